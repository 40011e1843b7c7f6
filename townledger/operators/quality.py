"""Declarative data-quality checks, evaluated in a single scan per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.errors import QualityError, RejectedRowsError
from townledger.operators.frames import TableProvider
from townledger.storage.folders import Location
from townledger.storage.releases import Dataset
from townledger.storage.scratch import Scratch, materialize_each, get_scratch_location

# Maximum number of invalid rows shown in an error message, alongside the path to the full table.
_EXAMPLES_IN_MESSAGE = 50


@dataclass(frozen=True)
class Check:
    """A single-column check, created with ``not_null``, ``unique`` or ``accepted_values``."""

    test_type: str
    column: str
    within: tuple[str, ...] = ()
    values: tuple = ()


# Maps each model name to its checks.
Suite = Mapping[str, Sequence[Check]]


def not_null(column: str) -> Check:
    """Create a check that counts one failure per row where ``column`` is null."""
    return Check("not_null", column)


def unique(column: str, within: Sequence[str] = ()) -> Check:
    """Create a check that counts one failure per duplicated non-null value per ``within`` group."""
    return Check("unique", column, within=tuple(within))


def accepted_values(column: str, values: Sequence) -> Check:
    """Create a check that counts one failure per distinct non-null value not in ``values``."""
    return Check("accepted_values", column, values=tuple(values))


def key(column: str, within: Sequence[str] = ()) -> tuple[Check, Check]:
    """Create the not-null and uniqueness checks that enforce a table's grain."""
    return not_null(column), unique(column, within)


def run_checks(rows: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with model, test_type, column_name, failures and passed."""
    # Each check selects its potentially invalid values. These are partially aggregated before the
    # shuffle, so even a heavily skewed value shuffles only one row per task.
    candidates = F.posexplode(F.array(*map(_candidate_value, checks))).alias(
        "check_no", "suspect"
    )
    value_counts = (
        rows.select(candidates).dropna().groupBy("check_no", "suspect").count()
    )
    result_structs = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(check.test_type).alias("test_type"),
            F.lit(check.column).alias("column_name"),
            _count_failures(check, F.col("check_no") == check_idx).alias("failures"),
        )
        for check_idx, check in enumerate(checks)
    ]
    return (
        value_counts.agg(F.array(*result_structs).alias("results"))
        .select(F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def run_suite(spark: SparkSession, models: TableProvider, suite: Suite) -> DataFrame:
    """Return the results of all checks in ``suite``, checking models concurrently."""
    return materialize_each(
        spark, lambda name: run_checks(models[name], name, suite[name]), suite
    )


def summarize(results: DataFrame) -> DataFrame:
    """Count check results by ``test_type``, with an ``all`` row for the overall totals."""
    test_types = F.explode(F.array("test_type", F.lit("all"))).alias("test_type")
    return (
        results.select(test_types, F.col("passed").alias("ok"))
        .groupBy("test_type")
        .agg(
            F.count("*").alias("total"),
            F.count_if("ok").alias("passed"),
            F.count_if(~F.col("ok")).alias("failed"),
        )
    )


def require_passing(rows: DataFrame, model: str, checks: Sequence[Check]) -> None:
    """Run the checks and raise ``QualityError`` listing any that failed."""
    failed = run_checks(rows, model, checks).filter(~F.col("passed")).take(len(checks))
    if failed:
        details = (
            f"{row.test_type}({row.column_name}) {row.failures} times" for row in failed
        )
        raise QualityError(f"{model} failed {', '.join(details)}")


def fail_on_invalid_rows(
    invalid_rows: DataFrame, reason: str, warehouse: str | None = None
) -> None:
    """Quarantine the distinct ``invalid_rows`` and raise ``RejectedRowsError`` if there are any.

    Rows are written to the ``refused`` dataset under ``warehouse``, or under the scratch location
    if no warehouse is given.
    """
    spark = invalid_rows.sparkSession
    with Scratch() as scratch:
        distinct_rows = scratch.materialize(invalid_rows.distinct())
        if not (count := distinct_rows.count()):
            return
        folder = (
            Location(spark, str(warehouse))
            if warehouse
            else get_scratch_location(spark)
        )
        with Dataset(folder / "refused").draft() as release:
            quarantined = release.write("refused", distinct_rows)
            release.mark(note={"problem": reason})
    path = (release.folder / "refused").path
    examples = quarantined.orderBy(*quarantined.columns).take(_EXAMPLES_IN_MESSAGE)
    values = "; ".join(" ".join(map(repr, row)) for row in examples)
    raise RejectedRowsError(
        f"{reason} ({count} distinct): {values}. All are in {path}", path
    )


def _candidate_value(check: Check) -> Column:
    """Return the group keys and value as a string array, or null for rows the check ignores."""
    value = F.col(check.column)
    if check.test_type == "not_null":
        is_candidate = value.isNull()
    elif check.test_type == "unique":
        is_candidate = value.isNotNull()
    else:
        is_candidate = value.isNotNull() & ~value.isin(*check.values)
    string_cols = (F.col(name).cast("string") for name in (*check.within, check.column))
    return F.when(is_candidate, F.array(*string_cols))


def _count_failures(check: Check, belongs_to_check: Column) -> Column:
    if check.test_type == "not_null":
        return F.coalesce(F.sum(F.when(belongs_to_check, F.col("count"))), F.lit(0))
    if check.test_type == "unique":
        return F.count_if(belongs_to_check & (F.col("count") > 1))
    return F.count_if(belongs_to_check)
