"""Data-quality checks.

A check returns the violating rows (empty means pass); a summary job folds
many checks into counts with one aggregate per table. A predicate that
evaluates to NULL is not a violation, so only the not-null check catches
NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.exprs import age_hours, as_datetime, conform, ts_lit
from meterline.operators.staging import REQUIRED_REQUEST_COLUMNS, retention_cutoff


# ---------------------------------------------------------------------------
# Row-level checks (violating rows)

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_predicate(col: str, values: Sequence[str]) -> Column:
    """True for a violation: a non-NULL value outside ``values``."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str],
                          where: Column | None = None) -> DataFrame:
    base = df if where is None else df.where(where)
    return base.where(accepted_predicate(col, values))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join)."""
    keys = parent.select(F.col(field_).alias(col)).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, on=col, how="left_anti")


def check_expression(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where ``expr`` is false (NULL passes)."""
    return df.where(~expr)


def check_not_empty(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.trim(F.col(col)) == "")


def range_predicate(col: str, min_value=None, max_value=None) -> Column:
    """True for a violation: outside inclusive bounds (NULL passes)."""
    c = F.col(col)
    conds = []
    if min_value is not None:
        conds.append(c < F.lit(min_value))
    if max_value is not None:
        conds.append(c > F.lit(max_value))
    out = conds[0]
    for x in conds[1:]:
        out = out | x
    return F.coalesce(out, F.lit(False))


def check_between(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    return df.where(range_predicate(col, min_value, max_value))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that are not positive."""
    return df.where(F.col(col) <= 0)


# ---------------------------------------------------------------------------
# Contracted checks over the staged tables

def negative_revenue_months(monthly: DataFrame) -> DataFrame:
    bad = (F.col("total_gross_revenue") < 0) | (F.col("total_net_revenue") < 0)
    return monthly.where(F.coalesce(bad, F.lit(False))).select(
        "account_id", "month_start_date", "total_net_revenue", "total_gross_revenue",
        F.lit("Negative revenue detected").alias("issue"))


def nonpositive_revenue_rows(fact: DataFrame) -> DataFrame:
    return check_positive(fact, "total_gross_revenue").select(
        "account_id", "model_variant", "source_region", "revenue_date", "total_gross_revenue")


def blank_name_violations(customers: DataFrame) -> DataFrame:
    names = [F.col("company_name"), F.col("account_name")]
    is_null = names[0].isNull() | names[1].isNull()
    is_empty = (F.trim(names[0]) == "") | (F.trim(names[1]) == "")
    return customers.where(is_null | F.coalesce(is_empty, F.lit(False))).select(
        "account_id", "company_name", "account_name", "loaded_at",
        F.when(is_null, F.lit("null")).otherwise(F.lit("empty")).alias("issue"))


def duplicate_request_ids(logs: dict[str, DataFrame]) -> DataFrame:
    """Request ids held by two or more rows of one raw log."""
    parts = []
    for name, df in logs.items():
        parts.append(df.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("loaded_at").alias("distinct_loads"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("source_log"), "request_id", "occurrences",
                    "distinct_loads"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REVENUE_GRAIN = ("account_id", "product_sku", "model_variant", "inference_scope", "region",
                 "billing_type", "currency_code", "revenue_date")


def repeated_revenue_grain(raw_revenue: DataFrame) -> DataFrame:
    """Grain keys held by two or more raw revenue rows (NULLs equal)."""
    distinct_rows = raw_revenue.groupBy(*raw_revenue.columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(*REVENUE_GRAIN).agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("snapshot_date").alias("snapshots"),
        F.count(F.lit(1)).alias("_distinct"))
        .where(F.col("rows") > 1)
        .select(*REVENUE_GRAIN, "rows", "snapshots",
                (F.col("rows") - F.col("_distinct")).alias("identical_rows")))


def quarantine_rejected_requests(logs: dict[str, DataFrame], as_of) -> DataFrame:
    """Raw request rows staging rejects, with the first failing reason."""
    cutoff = ts_lit(retention_cutoff(as_of))
    reason = F.when(F.col("event_timestamp") < cutoff, F.lit("stale"))
    for c in REQUIRED_REQUEST_COLUMNS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    parts = []
    for name, df in logs.items():
        parts.append(df.withColumn("reason", reason).where(F.col("reason").isNotNull())
                     .select(F.lit(name).alias("source_log"), "reason", *df.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Declared suites

@dataclass(frozen=True)
class Check:
    """One declared test: ``violation`` is a row predicate, true for a
    failing row. ``severity`` is 'error' or 'warn'; ``warn_after`` and
    ``error_after`` are optional failure-count thresholds."""
    model: str
    name: str
    violation: Column
    severity: str = "error"
    warn_after: int | None = None
    error_after: int | None = None


@dataclass
class AntiJoinCheck:
    """A relationship test: child values missing from the parent."""
    model: str
    name: str
    child_col: str
    parent: DataFrame
    parent_col: str
    severity: str = "warn"


@dataclass(frozen=True)
class UniqueCheck:
    """A test that no key of ``columns`` occurs twice."""
    model: str
    columns: tuple[str, ...]
    severity: str = "error"


def _grade(failures: Column, severity: str, warn_after=None, error_after=None) -> Column:
    if warn_after is None and error_after is None:
        level = F.lit("fail" if severity == "error" else "warn")
        return F.when(failures > 0, level).otherwise(F.lit("pass"))
    expr = None
    if error_after is not None:
        expr = F.when(failures > error_after, F.lit("fail"))
    if warn_after is not None:
        cond = failures > warn_after
        expr = F.when(cond, F.lit("warn")) if expr is None else expr.when(cond, F.lit("warn"))
    return expr.otherwise(F.lit("pass"))


RUN_CHECKS = ("model_name string, check_name string, severity string, failures bigint, "
              "status string")


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check],
               relationships: Sequence[AntiJoinCheck] = (),
               uniques: Sequence[UniqueCheck] = ()) -> DataFrame:
    """Failure counts and pass / warn / fail per check.

    Predicates and relationships of one table are counted in a single pass: its
    rows are added up per combination of referenced keys, each key is looked up
    once, and one aggregate sums the failures, unpivoted to one row per check.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in (*checks, *relationships)):
        predicates = [c for c in checks if c.model == model]
        lookups = [r for r in relationships if r.model == model]
        failures = {f"c{i}": F.count_if(F.coalesce(c.violation, F.lit(False)))
                    for i, c in enumerate(predicates)}
        graded = [(c.name, c.severity, f"c{i}", c.warn_after, c.error_after) for i, c in enumerate(predicates)]
        if lookups:
            keys = list(dict.fromkeys(r.child_col for r in lookups))
            rows = tables[model].groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
                F.count(F.lit(1)).alias("_rows"), *[c.alias(name) for name, c in failures.items()])
            failures = {name: F.sum(name) for name in failures}
            for i, r in enumerate(lookups):
                known = r.parent.select(F.col(r.parent_col).alias(f"_parent{i}")).distinct()
                rows = rows.join(known, F.col(f"_{r.child_col}") == F.col(f"_parent{i}"), "left")
                orphan = F.col(f"_{r.child_col}").isNotNull() & F.col(f"_parent{i}").isNull()
                failures[f"r{i}"] = F.sum(F.when(orphan, F.col("_rows")))
                graded.append((r.name, r.severity, f"r{i}", None, None))
        else:
            rows = tables[model]
        counts = rows.agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in failures.items()])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model_name"), F.lit(name).alias("check_name"),
                     F.lit(severity).alias("severity"), F.col(at).alias("failures"),
                     _grade(F.col(at), severity, warn_after, error_after).alias("status"))
            for name, severity, at, warn_after, error_after in graded]))))
    for u in uniques:
        repeated = (check_unique(tables[u.model], u.columns[0]) if len(u.columns) == 1
                    else check_unique_combination(tables[u.model], u.columns))
        parts.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(u.model).alias("model_name"), F.lit("unique_" + "_".join(u.columns)).alias("check_name"),
            F.lit(u.severity).alias("severity"), "failures",
            _grade(F.col("failures"), u.severity).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, RUN_CHECKS)


def store_failures(violations: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write all failing rows of each check below ``path`` for audit; returns
    the written folder of each check."""
    written = {}
    for name, df in violations.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        written[name] = target
    return written


# ---------------------------------------------------------------------------
# Contracts and freshness

class ContractError(ValueError):
    """A write was refused because the columns differ from the contract."""


def contract_violations(df: DataFrame, schema: StructType) -> list[str]:
    """Differences between ``df``'s columns and the declared ones."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"column {name} has type {have[name].simpleString()}, "
                            f"declared {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"undeclared column {name}")
    return problems


def enforce_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in declared column order, or raise naming each
    offending column.

    A NULL in a column declared NOT NULL ends the write of the rows with an error
    that names the column; they are not read an extra time.
    """
    problems = contract_violations(df, schema)
    if problems:
        raise ContractError("contract violated: " + "; ".join(problems))

    def checked(name: str) -> Column:
        refused = F.raise_error(F.lit(f"contract violated: NULL in column {name}"))
        return F.coalesce(F.col(name), refused).alias(name)
    return df.select(*[f.name if f.nullable else checked(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Freshness:
    warn_after_days: int
    error_after_days: int


# Declared freshness limits, in days since the newest load, per raw table.
# The two configuration tables have freshness off and are not listed.
FRESHNESS_LIMITS: dict[str, Freshness] = {
    "customer_details": Freshness(30, 60),
    "inference_user_token_usage_proprietary": Freshness(6, 12),
    "inference_user_token_usage_open_source": Freshness(6, 12),
    "revenue_account_daily": Freshness(25, 49),
    "resource_accelerator_inventory": Freshness(24, 48),
    "resource_model_utilization": Freshness(24, 48),
    "quota_default_rate_limits": Freshness(70, 140),
    "quota_customer_rate_limit_adjustments": Freshness(24, 48),
    "quota_customer_rate_limit_requests": Freshness(24, 48),
}

SOURCE_FRESHNESS = ("source_name string, max_loaded_at timestamp_ntz, age_hours double, "
                    "warn_after_days int, error_after_days int, status string")


def source_freshness(tables: dict[str, DataFrame], as_of,
                     limits: dict[str, Freshness] = FRESHNESS_LIMITS) -> DataFrame:
    """Grade each source by the age of its newest ``loaded_at``."""
    run_time = ts_lit(as_datetime(as_of))
    parts = []
    for name, df in tables.items():
        lim = limits[name]
        age = age_hours(F.col("max_loaded_at"), run_time)
        parts.append(df.agg(F.max("loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("source_name"), "max_loaded_at", age.alias("age_hours"),
            F.lit(lim.warn_after_days).alias("warn_after_days"),
            F.lit(lim.error_after_days).alias("error_after_days"),
            F.when(age > lim.error_after_days * 24, F.lit("error"))
            .when(age > lim.warn_after_days * 24, F.lit("warn"))
            .otherwise(F.lit("pass")).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, SOURCE_FRESHNESS)


class StaleSourceError(RuntimeError):
    """Raised by the freshness gate when a source is graded 'error'."""


def freshness_gate(freshness: DataFrame) -> list[str]:
    """Stop the build when a source is stale; returns warned sources.

    The result has one row per source, so collecting it is bounded.
    """
    rows = freshness.select("source_name", "status").collect()
    errors = [r.source_name for r in rows if r.status == "error"]
    if errors:
        raise StaleSourceError("stale sources: " + ", ".join(sorted(errors)))
    return sorted(r.source_name for r in rows if r.status == "warn")
