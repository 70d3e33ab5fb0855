"""Run one report from the command line and write it as Parquet.

    python -m playlens engagement.kpi_summary <tables_dir> <output_dir>

The first argument names a plan as ``<module>.<function>`` under
``playlens.plans``; the session comes from ``spark-submit`` or the
environment.
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    target, tables_dir, output = argv
    module_name, _, func_name = target.rpartition(".")
    plan = getattr(importlib.import_module(f"playlens.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"playlens {target}").getOrCreate()
    plan(spark, tables_dir).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
