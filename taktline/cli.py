"""The command line. ``python -m taktline --help`` lists the commands."""

import argparse
import inspect
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from taktline.catalog import JOBS, MONITORS, REPORTS
from taktline.forecasting.refresh import load_and_retrain
from taktline.forecasting.store import ForecastStore
from taktline.forecasting.topics import TOPICS
from taktline.functions.periods import GRAINS
from taktline.ingest.feed import merge_feed
from taktline.ingest.load import bulk_load, load_new_log_files, loaded_days
from taktline.ingest.roster import merge_roster
from taktline.operators.filters import entity_filter, narrow, next_business_day
from taktline.questions.english import answer_conversations
from taktline.semantic.model import plant_model
from taktline.semantic.query import metric_query
from taktline.semantic.sql import register_views, run_select
from taktline.session import build_session
from taktline.sources.arrivals import read_inbox_stream
from taktline.sources.plant import Plant, read_parquet
from taktline.sources.schemas import SCHEMAS
from taktline.sources.warehouse import Warehouse
from taktline.standards import Thresholds

_COMPARISONS = {
    "<=": operator.le,
    ">=": operator.ge,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "=": operator.eq,
}

_OPTIONS = {
    "--data": dict(required=True, help="folder of Parquet tables, or a warehouse"),
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--staging": dict(
        required=True, help="folder with one subfolder of CSV files per table"
    ),
    "--store": dict(
        required=True,
        help="folder of the saved models and stored runs; may be the warehouse",
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        help="day of asking; by default the first weekday after the log ends",
    ),
    "--period": dict(
        help="2023, 2023-Q3, 2023-03, 2023-03-14, 2023-03-01..2023-04-15, last_week, last_month, last_N_months, "
        "year_to_date, trailing_N, prior_business_day"
    ),
    "--task": dict(nargs="+", help="keep only these task ids"),
    "--employee": dict(nargs="+", help="keep only these employee ids"),
    "--dept": dict(nargs="+", help="keep only these department ids"),
    "--grain": dict(choices=GRAINS),
    "--threshold": dict(
        nargs="+",
        metavar="NAME=VALUE",
        help=", ".join(field.name for field in fields(Thresholds)),
    ),
}
_SCOPE_OPTIONS = ("--data", "--as-of", "--period", "--task", "--employee", "--dept")


def _load_plant(spark: SparkSession, args: argparse.Namespace) -> Plant:
    filters = {
        name: getattr(args, name)
        for name in ("period", "as_of", "task", "employee", "dept")
    }
    return narrow(Plant.read(spark, args.data), **filters)


def _parse_thresholds(args: argparse.Namespace) -> Thresholds | None:
    limits = dict(setting.partition("=")[::2] for setting in args.threshold or ())
    unknown = limits.keys() - {field.name for field in fields(Thresholds)}
    if unknown:
        raise ValueError(f"unknown threshold {min(unknown)!r}")
    return (
        Thresholds(**{name: float(value) for name, value in limits.items()})
        if limits
        else None
    )


def _call(function: Callable, *inputs, context: dict, **options):
    """Pass the options that were given, refusing any that the function lacks, and whatever it takes of ``context``."""
    signature = inspect.signature(function)
    given = {
        name: value for name, value in context.items() if name in signature.parameters
    }
    given |= {name: value for name, value in options.items() if value is not None}
    try:
        signature.bind(*inputs, **given)
    except TypeError as error:
        raise ValueError(f"{function.__name__}: {error}") from error
    return function(*inputs, **given)


def _parse_filters(conditions: Sequence[str]) -> list[tuple[str, Callable]]:
    def parse(condition: str) -> tuple[str, Callable]:
        match = re.fullmatch(f"(.+?)({'|'.join(_COMPARISONS)})(.*)", condition)
        if not match:
            raise ValueError(
                f"{condition!r} is not of the form name=value or name<value"
            )
        name, sign, value = map(str.strip, match.groups())
        return name, lambda column: _COMPARISONS[sign](column, value)

    return [parse(condition) for condition in conditions]


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, on the whole log or a part of it."""
    first, second = args.compare or (None, None)
    options = dict(
        grain=args.grain,
        k=args.top,
        thresholds=_parse_thresholds(args),
        first=first,
        second=second,
    )
    return _call(
        REPORTS[args.name],
        _load_plant(spark, args),
        context={"as_of": args.as_of},
        **options,
    )


def metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute named metrics by any dimensions."""
    return metric_query(
        _load_plant(spark, args),
        args.metrics,
        args.by,
        grain=args.grain,
        where=_parse_filters(args.where),
        having=_parse_filters(args.having),
        order=args.order.split(",") if args.order else (),
        limit=args.limit,
        model=plant_model(as_of=args.as_of),
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one read-only SQL statement over the tables, facts and series."""
    register_views(_load_plant(spark, args), args.as_of)
    return run_select(spark, args.statement)


def job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made jobs on a data folder."""
    return _call(JOBS[args.name], spark, args.data, context={}, as_of=args.as_of)


def ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a question in plain English, and any follow-ups, with the rows behind each answer."""
    plant = Plant.read(spark, args.data)
    as_of = args.as_of or next_business_day(plant.log)
    turns = [
        (1, turn, datetime.combine(as_of, time.max), text)
        for turn, text in enumerate(args.questions)
    ]
    answers = answer_conversations(
        spark.createDataFrame(turns, SCHEMAS["manager_question"]), plant, as_of
    )
    for reply in answers.replies.orderBy("turn", "part").collect():
        print(f"> {reply.question}\n{reply.answer}\n")
        if reply.status == "answered" and (reply.breakdown or reply.report):
            rows = answers.rows.where(f"turn = {reply.turn} AND part = {reply.part}")
            rows.select(rows.columns[3:]).orderBy("member_rank", "member_id").show(
                args.show, truncate=False
            )
        elif reply.status == "see_report":
            ids = {
                "task": reply.task_id,
                "employee": reply.employee_id,
                "dept": reply.dept_id,
            }
            period = None if reply.report == "quarter_comparison" else reply.period_name
            scope = narrow(plant, period=period, as_of=as_of, **ids)
            rows = _call(REPORTS[reply.report], scope, context={"as_of": as_of})
            named = {
                kind: value
                for kind, value in ids.items()
                if f"{kind}_id" in rows.columns
            }
            entity_filter(rows, **named).show(args.show, truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the four base tables with the staged CSV files."""
    return bulk_load(
        Warehouse(spark, args.warehouse), args.staging, namespace=args.namespace
    )


def load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the staged log files that are not loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    load_new_log_files(warehouse, args.staging)
    return loaded_days(warehouse).orderBy("task_date", ascending=False)


def roster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the staged employee files into the employee table."""
    return merge_roster(Warehouse(spark, args.warehouse), args.staging)


def feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of live reports into the stored log."""
    merge_feed(
        Warehouse(spark, args.warehouse),
        read_parquet(spark, args.reports, SCHEMAS["task_feed"]),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the merged reports into the files of the stored log."""
    Warehouse(spark, args.warehouse).log.compact()


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the models of all four forecast topics."""
    store = ForecastStore(spark, args.store)
    store.train(Plant.read(spark, args.data))
    return store.list_models()


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast from the saved models and store the run."""
    store = ForecastStore(spark, args.store)
    return store.record(
        store.forecast(args.topic, args.periods, args.series, args.interval), args.stamp
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new log files, retrain and store fresh forecasts in the warehouse."""
    return load_and_retrain(Warehouse(spark, args.warehouse), args.staging)


def monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live table current from the Parquet files that arrive in an inbox."""
    build, table = MONITORS[args.name]
    context = {"plant": Plant.read(spark, args.data)}
    live = _call(
        build,
        read_inbox_stream(spark, args.inbox, table),
        args.target,
        context=context,
        thresholds=_parse_thresholds(args),
    )
    if args.every:
        live.start(processingTime=args.every).awaitTermination()
    else:
        live.catch_up()
    return live.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="taktline", description="Assembly-line operations analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *options: str, has_result: bool = True) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        if has_result:
            sub.add_argument(
                "--out", help="write the whole result as Parquet to this new folder"
            )
        sub.add_argument(
            "--show",
            type=int,
            default=40,
            help="rows to print without --out (default 40)",
        )
        return sub.add_argument

    add = command(report, *_SCOPE_OPTIONS, "--grain", "--threshold")
    add("name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS))
    add("--top", type=int, help="length of a ranking")
    add(
        "--compare",
        nargs=2,
        metavar="PERIOD",
        help="the two periods of compare_periods",
    )

    add = command(metrics, *_SCOPE_OPTIONS, "--grain")
    add("metrics", nargs="+")
    add("--by", nargs="+", default=[], help="dimensions")
    add("--where", nargs="+", default=[], help="row filters such as gender=Female")
    add(
        "--having", nargs="+", default=[], help="group filters such as 'on_time_pct<90'"
    )
    add("--order", help="comma-separated columns; write --order=-name for descending")
    add("--limit", type=int)

    command(sql, *_SCOPE_OPTIONS)("statement")
    command(job, "--data", "--as-of")(
        "name", choices=JOBS, metavar="NAME", help=", ".join(JOBS)
    )
    command(ask, "--data", "--as-of", has_result=False)("questions", nargs="+")

    command(load, "--staging", "--warehouse")(
        "--namespace", help="also publish the tables to this catalog namespace"
    )
    command(load_new, "--staging", "--warehouse")
    command(roster, "--staging", "--warehouse")
    command(feed, "--warehouse", has_result=False)(
        "reports", help="Parquet file or folder shaped like task_feed"
    )
    command(compact, "--warehouse", has_result=False)
    command(train, "--data", "--store")

    add = command(forecast, "--store")
    add("--topic", choices=TOPICS, help="all four by default")
    add("--periods", type=int, help="horizon; 30 working days or 12 weeks by default")
    add("--series", help="one task or department id")
    add("--interval", type=float, default=0.8)
    add(
        "--stamp",
        type=datetime.fromisoformat,
        help="the run's timestamp; now in UTC by default",
    )

    command(refresh, "--staging", "--warehouse")

    add = command(monitor, "--data", "--threshold")
    add("name", choices=MONITORS)
    add("--inbox", required=True, help="folder in which the files arrive")
    add("--target", required=True, help="folder of the live table and its progress")
    add(
        "--every",
        help="keep running with this interval, such as '1 minute'; by default catch up and stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.show, truncate=False)
