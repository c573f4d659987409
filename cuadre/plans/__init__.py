"""Jobs and reports, organized into one package per business domain.

Each module exposes up to three kinds of function:

* *plans* transform :class:`~cuadre.sources.tables.Tables` into a DataFrame without publishing;
* *jobs*, named ``run_...``, publish to a :class:`~cuadre.sources.warehouse.Warehouse` and return
  a :class:`~cuadre.plans.runs.RunResult`;
* *queries* take ``(spark, source)``, run a plan or a job and return its report as a DataFrame.

The *reports* in :mod:`cuadre.plans.published` take a warehouse and read its published tables.
"""
