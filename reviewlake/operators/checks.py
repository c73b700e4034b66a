"""Declarative data quality checks. Each returns its violations; `build_check_report` counts all."""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reviewlake.functions.calendar import utc_midnight
from reviewlake.operators.joins import null_safe_join, union_all
from reviewlake.operators.views import View

PASS, WARN, ERROR = "pass", "warn", "error"
LABEL_COLUMNS = ("table_name", "column_name", "check_name", "severity")

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule for one column of a table, evaluated per group if `group_by` is given.

    `scope` is a SQL predicate that selects the rows counted by `build_check_report`.
    """

    name: ClassVar[str]
    table: str
    column: str
    _: KW_ONLY
    severity: str = ERROR
    scope: str = "true"

    @property
    def value(self) -> Column:
        """The column expression being checked."""
        return F.expr(self.column)

    @property
    def labels(self) -> dict[str, str]:
        """The values that identify this check in a report, keyed by column name."""
        return dict(
            zip(LABEL_COLUMNS, (self.table, self.column, self.name, self.severity))
        )

    def labelled_violations(self, tables: Tables) -> DataFrame:
        """Return the violations with the check's `labels` added as columns."""
        label_columns = {name: F.lit(value) for name, value in self.labels.items()}
        return self.violations(tables).withColumns(label_columns)

    @abstractmethod
    def violations(self, tables: Tables, group_by: Sequence[str] = ()) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""

    def on_source(self, view: View) -> Self:
        """Rewrite a check on a view to run on its source table. The view must have no limit."""
        column = view.expressions.get(self.column, self.column)
        return replace(self, table=view.source, column=column, scope=view.where)


class RowCheck(Check):
    """A row-level check. All row-level checks on a table share a single scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def failures(self) -> Column:
        """Return an aggregate expression that counts the violations."""
        return F.count_if(F.expr(self.scope) & self.fails())

    def violations(self, tables: Tables, group_by: Sequence[str] = ()) -> DataFrame:
        return tables[self.table].filter(self.fails())


class NotNull(RowCheck):
    """Fails for each row whose value is null. Empty strings pass."""

    name = "not_null"

    def fails(self) -> Column:
        return self.value.isNull()


@dataclass(frozen=True)
class CriticalFields(RowCheck):
    """Fails once for each row in which any of `fields` is null."""

    name = "critical_fields"
    fields: Sequence[str]

    def fails(self) -> Column:
        return reduce(or_, (F.expr(field).isNull() for field in self.fields))

    def on_source(self, view: View) -> Self:
        fields = [view.expressions[field] for field in self.fields]
        return replace(super().on_source(view), fields=fields)


@dataclass(frozen=True)
class ValidRange(RowCheck):
    """Fails for each row whose value is NaN or outside the inclusive bounds. Nulls pass."""

    name = "valid_range"
    low: float
    high: float

    def fails(self) -> Column:
        return ~self.value.between(self.low, self.high) | F.isnan(self.value)


@dataclass(frozen=True)
class NoFutureDates(RowCheck):
    """Fails for each row whose timestamp falls on a UTC date after `today`. Nulls pass."""

    name = "no_future_dates"
    today: date

    def fails(self) -> Column:
        return self.value >= utc_midnight(self.today + timedelta(days=1))


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Fails for each distinct value not in `accepted`, reporting its `row_count`. Nulls pass."""

    name = "accepted_values"
    accepted: Sequence[object]

    def fails(self) -> Column:
        return ~self.value.isin(*self.accepted)

    def failures(self) -> Column:
        return F.count_distinct(F.when(F.expr(self.scope) & self.fails(), self.value))

    def violations(self, tables: Tables, group_by: Sequence[str] = ()) -> DataFrame:
        invalid_df = super().violations(tables)
        return invalid_df.groupBy(*group_by, self.column).agg(
            F.count("*").alias("row_count")
        )


class Unique(Check):
    """Fails for each duplicated non-null value, reporting its `row_count`."""

    name = "unique"

    def violations(
        self,
        tables: Tables,
        group_by: Sequence[str] = (),
        measures: Sequence[Column] = (),
    ) -> DataFrame:
        """Return the duplicated values, with any additional aggregates given in `measures`."""
        df = tables[self.table].filter(self.value.isNotNull())
        counts = df.groupBy(*group_by, self.value).agg(
            F.count("*").alias("row_count"), *measures
        )
        return counts.filter("row_count > 1")


@dataclass(frozen=True)
class Relationship(Check):
    """Fails for each row whose non-null foreign key matches no `parent_key` in `parent_table`."""

    name = "relationships"
    parent_table: str
    parent_key: str
    parent_key_repeats: bool = True

    def violations(self, tables: Tables, group_by: Sequence[str] = ()) -> DataFrame:
        keys = [*group_by, self.column]
        return null_safe_join(
            self._linked(tables), self._known(tables, group_by), keys, "left_anti"
        )

    def failure_counts(self, tables: Tables, group_by: Sequence[str]) -> DataFrame:
        """Return the `group_by` columns and a `failures` count for each orphaned foreign key.

        Rows are pre-aggregated so that the join processes each key only once.
        """
        keys = [*group_by, self.column]
        counts = self._linked(tables).groupBy(*keys).agg(F.count("*").alias("failures"))
        return counts.join(self._known(tables, group_by), keys, "left_anti").select(
            *group_by, "failures"
        )

    def _linked(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(F.expr(self.scope) & self.value.isNotNull())

    def _known(self, tables: Tables, group_by: Sequence[str]) -> DataFrame:
        df = tables[self.parent_table].select(
            *group_by, F.col(self.parent_key).alias(self.column)
        )
        return df.distinct() if self.parent_key_repeats else df


def build_check_report(
    checks: Sequence[Check],
    tables: Tables,
    groups: DataFrame | None = None,
    views: Mapping[str, View] | None = None,
) -> DataFrame:
    """Return one row per check with its `failures` count and `status` ('pass' or its severity).

    If `groups` is given, checks are evaluated per group and every table must have its columns.
    Row-level and uniqueness checks on `views` run on their source tables, so each table is scanned
    once for all its row-level checks and grouped once per key.
    """
    if groups is None:
        groups = tables[checks[0].table].sparkSession.range(1, numPartitions=1).select()
    group_by = groups.columns
    # Seed every count with zero so that a group with no rows in a table is still reported.
    index_expr = f"explode(sequence(0, {len(checks) - 1})) AS number"
    counts = [groups.selectExpr("*", index_expr, "0L AS failures")]
    row_checks = defaultdict(list)
    unique_checks = defaultdict(list)
    for index, check in enumerate(checks):
        if views and check.table in views:
            check = check.on_source(views[check.table])
        if isinstance(check, RowCheck):
            row_checks[check.table] += [F.lit(index), check.failures()]
        elif isinstance(check, Unique):
            is_duplicate = F.count_if(F.expr(check.scope)) > 1
            unique_checks[check.table, check.column] += [
                F.lit(index),
                is_duplicate.cast("long"),
            ]
        else:
            counts.append(
                check.failure_counts(tables, group_by).withColumn(
                    "number", F.lit(index)
                )
            )
    scans = [
        tables[table].groupBy(*group_by).agg(F.create_map(*map_args).alias("results"))
        for table, map_args in row_checks.items()
    ]
    scans += [
        Unique(*key).violations(
            tables, group_by, [F.create_map(*map_args).alias("results")]
        )
        for key, map_args in unique_checks.items()
    ]
    counts += [
        df.selectExpr(*group_by, "explode(results) AS (number, failures)")
        for df in scans
    ]

    totals = (
        union_all(counts)
        .groupBy(*group_by, "number")
        .agg(F.sum("failures").alias("failures"))
    )
    label_schema = ArrayType(
        StructType([StructField(c, StringType()) for c in LABEL_COLUMNS])
    )
    labels = F.from_json(
        F.lit(json.dumps([check.labels for check in checks])), label_schema
    )
    report = totals.withColumn("check", labels[F.col("number")]).select(
        *group_by, "check.*", "failures"
    )
    status = F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    return report.withColumn("status", status)
