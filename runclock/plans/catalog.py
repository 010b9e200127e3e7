"""Registry of built-in reports. Each takes a session and either a table directory or ``Inputs``."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from runclock.plans import (
    breakdowns,
    checks,
    comparisons,
    diagnostics,
    live,
    logs,
    models,
    run_reports,
    stages,
    tasks,
    timelines,
)
from runclock.plans.inputs import Inputs

# Run filter options supported by every report.
RUN_OPTIONS = ("run_ids", "algos")

REPORT_MODULES = (
    logs,
    tasks,
    stages,
    breakdowns,
    timelines,
    comparisons,
    run_reports,
    checks,
    diagnostics,
    models,
    live,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def options_of(name: str) -> dict[str, object]:
    """Return the options a report accepts, with their default values."""
    _, _, *options = inspect.signature(REPORTS[name]).parameters.values()
    return {option.name: option.default for option in options} | dict.fromkeys(
        RUN_OPTIONS
    )


def publish_reports(
    inputs: Inputs, names: Sequence[str], output: str, /, **options
) -> dict[str, DataFrame]:
    """Write each named report to ``output/NAME`` and return DataFrames that read the output.

    The logs are decoded only once. Each report receives only the ``options`` it accepts.
    """
    if unknown_reports := [name for name in names if name not in REPORTS]:
        raise ValueError(f"unknown reports {unknown_reports}")
    if unused_options := set(options).difference(*map(options_of, names)):
        raise ValueError(
            f"none of the reports takes the options {sorted(unused_options)}"
        )
    filtered_inputs = inputs.only(*map(options.get, RUN_OPTIONS))
    spark = inputs.spark
    decoded_inputs = filtered_inputs.decoded()
    published = {}
    for name in dict.fromkeys(names):
        report_options = {
            option: options[option] for option in options_of(name) if option in options
        }
        report = REPORTS[name](spark, decoded_inputs, **report_options)
        report.write.parquet(f"{output}/{name}")
        published[name] = spark.read.schema(report.schema).parquet(f"{output}/{name}")
    return published
