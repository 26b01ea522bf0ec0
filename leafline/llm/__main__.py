"""Run one corpus plan on a folder of tables, and write its result as a new Parquet table."""

import argparse
import inspect

from pyspark.sql import SparkSession

from leafline.llm import plans


def main() -> None:
    plans_by_name = {
        name: plan
        for name, plan in inspect.getmembers(plans, inspect.isfunction)
        if plan.__module__ == plans.__name__
        and "data_dir" in inspect.signature(plan).parameters
    }
    parser = argparse.ArgumentParser(prog="python -m leafline.llm", description=__doc__)
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"leafline {args.plan}").getOrCreate()
    plans_by_name[args.plan](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
