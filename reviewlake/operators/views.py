"""A simple SELECT, defined once and used both on DataFrames and as a view in Spark's catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class View:
    """A SELECT over one table. `columns` and `where` are SQL expressions.

    Rows are ordered by the `descending` columns, then by the `ascending` ones, nulls last.
    """

    source: str
    columns: Sequence[str]
    where: str = "true"
    descending: Sequence[str] = ()
    ascending: Sequence[str] = ()
    limit: int | None = None

    @property
    def order(self) -> list[Column]:
        """The view's ordering as sort expressions."""
        return [
            *map(F.desc_nulls_last, self.descending),
            *map(F.asc_nulls_last, self.ascending),
        ]

    @property
    def expressions(self) -> dict[str, str]:
        """A mapping from each output column name to its SQL expression over the source table."""
        parts = (column.rpartition(" AS ") for column in self.columns)
        return {name: expression or name for expression, _, name in parts}

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the view to any DataFrame that has the source table's columns."""
        df = df.filter(self.where).selectExpr(*self.columns)
        if order := self.order:
            df = df.orderBy(*order)
        return df if self.limit is None else df.limit(self.limit)

    def sql(self, relation: str) -> str:
        """Render the view as a SQL query against `relation`."""
        order = [f"{name} DESC NULLS LAST" for name in self.descending]
        order += [f"{name} ASC NULLS LAST" for name in self.ascending]
        query = f"SELECT {', '.join(self.columns)} FROM {relation} WHERE {self.where}"
        if order:
            query += f" ORDER BY {', '.join(order)}"
        return query if self.limit is None else f"{query} LIMIT {self.limit}"


def quote_sql_string(value: str) -> str:
    """Return a SQL string literal with quotes, backslashes and ${variable} references escaped."""
    return "'" + "".join(f"\\u{ord(c):04x}" if c in "'\\$" else c for c in value) + "'"
