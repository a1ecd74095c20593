"""Helpers for declaring KPI views and their certainty levels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.governance import CONFIRMED, ESTIMATED, certainty_literal
from tallyhouse.plans.tables import MARTS, Builder, Table, table
from tallyhouse.policy import Policy

CONFIRMED_TRANSACTION = "is_confirmed_transaction"


@dataclass(frozen=True, eq=False, repr=False)
class KpiView(Table):
    """A KPI view in the marts layer.

    Attributes:
        level: The certainty level of the view's metrics.
        is_finance: Whether the view reports monetary amounts to finance.
        atp_measures: For inventory snapshot views, the available-to-promise columns.
        counts: For inventory snapshot views, all other numeric columns.
    """

    level: str = CONFIRMED
    is_finance: bool = False
    atp_measures: Sequence[str] = ()
    counts: Sequence[str] = ()


def with_certainty_labels(
    df: DataFrame, level: str = CONFIRMED, is_finance: bool = False
) -> DataFrame:
    """Add the certainty level and, for finance metrics, a flag for whether payments confirm them."""
    finance_cols = (
        [lit(level != ESTIMATED).alias(CONFIRMED_TRANSACTION)] if is_finance else []
    )
    return df.select("*", *finance_cols, certainty_literal(level))


def shared_aggregate(*, reads: Sequence[Table]) -> Callable[[Builder], Table]:
    """Declare an aggregate shared by several views, so its fact tables are scanned once per load."""
    return table(MARTS, reads=reads, is_costly=True)


def kpi_view(
    *,
    reads: Sequence[Table],
    level: str = CONFIRMED,
    is_finance: bool = False,
    **measures: Sequence[str],
) -> Callable[[Builder], KpiView]:
    """Declare the decorated function as the view ``vw_<function name>``, with certainty labels."""

    def decorator(builder: Builder) -> KpiView:
        base_table = table(MARTS, reads=reads)(builder)

        def build(*inputs: DataFrame, policy: Policy) -> DataFrame:
            return with_certainty_labels(
                base_table(*inputs, policy=policy), level, is_finance
            )

        name = f"vw_{base_table.name}"
        view_options = dict(level=level, is_finance=is_finance, **measures)
        return KpiView(MARTS, name, (), build, base_table.reads, **view_options)

    return decorator
