"""Run a plan from the command line: ``python -m fleetring status_events /data/fleet``."""

import argparse
import inspect
from collections.abc import Sequence

from fleetring.plans import TOPICS, all_plans, get_topic_plans
from fleetring.session import build_session, tune_shuffle_partitions
from fleetring.sources.files import Folder


def format_plan_descriptions() -> str:
    lines = []
    for topic in TOPICS:
        lines.append(f"\n{topic}:")
        lines += [
            f"  {name:27}{plan.__doc__}"
            for name, plan in get_topic_plans(topic).items()
        ]
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    plans = all_plans()
    parser = argparse.ArgumentParser(
        prog="fleetring",
        epilog=format_plan_descriptions(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=plans, metavar="plan", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="the folder of input tables, each named <table>.parquet"
    )
    parser.add_argument(
        "--out-dir", help="where the plan keeps its store, tables or model"
    )
    parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; else some rows are shown",
    )
    args = parser.parse_args(argv)

    plan = plans[args.plan]
    if args.out_dir and "out_dir" not in inspect.signature(plan).parameters:
        parser.error(
            f"{args.plan} keeps no tables; use --result to save what it returns"
        )
    spark = build_session()
    tune_shuffle_partitions(spark, Folder(spark, args.data_dir).n_bytes())
    result_df = plan(spark, args.data_dir, *([args.out_dir] if args.out_dir else []))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
