"""Spark analytics for workforce survey data on digital habits, health and work.

``habitscope.sources`` opens and writes the tables, ``habitscope.functions`` and
``habitscope.operators`` hold reusable expressions and transforms, ``habitscope.plans`` the
dashboard analyses and batch jobs, ``habitscope.streaming`` the incremental and streaming jobs, and
``habitscope.jobs`` one entry point per analysis taking a session and a table folder.
"""

# Version of the job layouts: streaming state and checkpoints under a work folder belong to it.
__version__ = "0.1"
