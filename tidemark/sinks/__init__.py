"""Writers that deliver shaped rows from the executors.

Each writer takes the DataFrame a shaping job produced and sends it from
the tasks, never through the driver. Stores without a Spark connector are
reached through a *client factory*: a picklable callable that opens one
client per task (``factory()``), used for all of that task's rows and closed
at the end. Writes are keyed (document id, hash field, cell, chunk id), so a
retried task or a replayed micro-batch overwrites instead of duplicating.
"""
