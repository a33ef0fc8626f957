"""Run a job by name: ``python -m tillguard JOB DATA_DIR [--output-dir DIR]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from tillguard.plans import (
    card_scoring,
    detectors,
    evaluation,
    explanation,
    features,
    ingestion,
    investigation,
    monitoring,
    profiling,
    replays,
    training,
)
from tillguard.runtime import build_session
from tillguard.sources.store import Store

JOB_MODULES = (
    ingestion,
    profiling,
    features,
    detectors,
    training,
    evaluation,
    explanation,
    card_scoring,
    investigation,
    monitoring,
    replays,
)


def jobs() -> dict[str, Callable]:
    """Return the public functions in ``JOB_MODULES`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = jobs()
    width = max(map(len, jobs_by_name))
    jobs_help = "\n".join(
        f"  {name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m tillguard",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output-dir",
        help="where to store the job's tables and its result; else rows are shown",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    job = jobs_by_name[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **({"output_dir": args.output_dir} if writes_tables else {}),
    )
    if args.output_dir:
        result_store = Store(spark, f"{args.output_dir}/results").write(
            **{args.job: result}
        )
        print(
            f"{result_store.version_folder(result_store.versions()[-1])}/{args.job}.parquet"
        )
    else:
        result.show()


if __name__ == "__main__":
    main()
