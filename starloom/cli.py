"""Run one named job and write its result.

    python -m starloom.cli fact_plays /data/raw /data/star/fact_plays
    spark-submit --py-files starloom.zip -m starloom.cli top_songs /data/raw /data/out/top

The job reads the raw tables under the data folder and its result is
written as Parquet to the output folder (refusing to replace an existing
folder unless ``--overwrite`` is given).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import housing, keyed, loads, music, quality
from starloom.session import build_session


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of ``starloom.jobs``: public functions taking (spark, data_dir)."""
    out = {}
    for module in (music, housing, keyed, loads, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="starloom", description="Run one starloom job.")
    parser.add_argument("job", choices=sorted(registry()))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to (Parquet)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    args = parser.parse_args(argv)
    session = spark or build_session(f"starloom-{args.job}")
    result = registry()[args.job](session, args.data_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
