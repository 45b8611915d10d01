"""panelbeam: PySpark jobs for indicator panels.

Start with ``panelbeam.plans.jobs`` (one function per job, taking a session and
a folder of Parquet tables), ``panelbeam.plans.cleaning`` and
``panelbeam.plans.report`` for the composed pipelines, and
``panelbeam.operators`` for the building blocks.
"""

__version__ = "0.1.0"
