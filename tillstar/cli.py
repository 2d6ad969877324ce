"""Run any job, report, check or analysis from the command line."""

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    affinity,
    cards,
    customers,
    estimates,
    products,
    revenue,
    stores,
)
from tillstar.cleaning import previews, tables, values
from tillstar.models import (
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillstar.plans import (
    building,
    landing,
    loading,
    merging,
    previewing,
    publishing,
    reporting,
    restating,
)
from tillstar.quality import audits, constraints, deliveries, identity
from tillstar.reports import ad_hoc, breakdowns, business, timeline
from tillstar.session import build_session
from tillstar.settings import resolve_location
from tillstar.sources import card_pages, product_files, sale_time_files, store_responses
from tillstar.sources.locations import open_location
from tillstar.star import Star
from tillstar.streaming import monthly_revenue, orders, sale_times, visits

_MODULES = (
    *(
        landing,
        building,
        previewing,
        publishing,
        loading,
        reporting,
        merging,
        restating,
    ),
    *(
        business,
        timeline,
        breakdowns,
        ad_hoc,
        constraints,
        audits,
        deliveries,
        identity,
    ),
    *(
        card_pages,
        store_responses,
        product_files,
        sale_time_files,
        tables,
        values,
        previews,
    ),
    *(revenue, stores, products, customers, cards, affinity, estimates),
    *(orders, sale_times, monthly_revenue, visits),
    *(demand, segments, repeat_purchase, recommendations, categories),
)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required positional arguments are a Spark session and a source."""

    def is_command(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        required = [
            p.name
            for p in parameters
            if p.default is p.empty and p.kind is p.POSITIONAL_OR_KEYWORD
        ]
        return len(required) == 2 and required[0] == "spark"

    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_command(function)
    }


def _parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML and falling back to a plain string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="a folder of tables, or a .toml file that describes the source"
    )
    common.add_argument(
        "--target",
        help="where to write: a folder, or a .toml file that describes the target",
    )
    common.add_argument(
        "--wide",
        help="where enrich_orders wrote its table, to spare an analysis the joins",
    )
    common.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    common.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function).replace("``", "")
        parameters = list(inspect.signature(function).parameters.values())[2:]
        defaults = ", ".join(
            f"{p.name}={p.default!r}" for p in parameters if p.default is not p.empty
        )
        epilog = defaults and f"Parameters: {defaults}"
        subparsers.add_parser(
            name,
            parents=[common],
            help=doc.splitlines()[0],
            description=doc,
            epilog=epilog,
        )
    return parser


def _build_kwargs(
    function: Callable, overrides: dict[str, object]
) -> dict[str, object]:
    """Build kwargs from ``--set``. A TOML table overrides fields of a dataclass default such as ``CleaningOptions``."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return {
        name: (
            dataclasses.replace(defaults[name], **value)
            if dataclasses.is_dataclass(defaults.get(name))
            else value
        )
        for name, value in overrides.items()
    }


def _run(
    spark: SparkSession, function: Callable[..., DataFrame], args: argparse.Namespace
) -> DataFrame:
    source = resolve_location(spark, args.source)
    target = args.target and resolve_location(spark, args.target)
    if args.wide:
        wide_orders = open_location(spark, resolve_location(spark, args.wide)).read(
            building.WIDE_TABLE
        )
        source = Star.open(spark, source).with_wide_orders(wide_orders)

    kwargs = _build_kwargs(function, dict(args.set))
    if "sources" in kwargs:
        kwargs["sources"] = resolve_location(spark, kwargs["sources"])
    if "target" in inspect.signature(function).parameters:
        return function(spark, source, target=target, **kwargs)
    result = function(spark, source, **kwargs)
    return (
        open_location(spark, target).replace(result, args.command) if target else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    function = discover_commands()[args.command]
    try:
        inspect.signature(function).bind_partial(**dict(args.set))
    except TypeError as exc:
        parser.error(f"{args.command} {exc}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    _run(build_session(), function, args).show(args.show, truncate=False)
