"""Declaring a table: a function of DataFrames, with the tables it reads and the grain it keeps.

A declared table can still be called like the function it wraps, on any DataFrames with the right
columns. A function that has a ``policy`` parameter is given the business settings.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.operators.governance import Rule, flag_anomalies, resolve_anomalies
from tallyhouse.policy import DEFAULT_POLICY, Policy

BRONZE = "bronze"
SILVER_FLAGGED = "silver_flagged"
SILVER = "silver"
GOLD = "gold"
MARTS = "marts"

Builder = Callable[..., DataFrame]


def _call_with_optional_policy(
    function: Callable[..., Any], inputs: Sequence[DataFrame], policy: Policy
) -> Any:
    wants_policy = "policy" in inspect.signature(function).parameters
    return function(*inputs, policy=policy) if wants_policy else function(*inputs)


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table of the warehouse.

    Attributes:
        layer: The layer it is stored in.
        name: Its name within that layer.
        grain: The columns that identify a row.
        build: Makes its rows from those of ``reads``; None for a source table.
        reads: The tables it is made from. Without any, ``build`` is given the session.
        dated_by: The date column by whose month it is partitioned when stored.
        is_costly: Whether it is cheaper to store once than to compute for each of its readers.
    """

    layer: str
    name: str
    grain: tuple[str, ...] = ()
    build: Builder | None = None
    reads: tuple["Table", ...] = ()
    dated_by: str | None = None
    is_costly: bool = False

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    def compute(
        self, inputs: Sequence[DataFrame], policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Its rows, given those of each table in ``reads``."""
        return _call_with_optional_policy(self.build, inputs, policy)

    def __call__(
        self, *inputs: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        return self.compute(inputs, policy)

    def __repr__(self) -> str:
        return f"<table {self.path}>"

    def ancestors(self) -> set["Table"]:
        """Every table that this one is made from, directly or not."""
        return {
            ancestor
            for parent in self.reads
            for ancestor in (parent, *parent.ancestors())
        }


class GovernedTable(Table):
    """A corrected Silver table. It reads only its flagged, not yet corrected twin."""

    @property
    def flagged(self) -> Table:
        return self.reads[0]

    def __call__(
        self, *inputs: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        return self.compute([self.flagged.compute(inputs, policy)], policy)


def table(
    layer: str, *, reads: Sequence[Table], grain: Sequence[str] = (), **storage: Any
) -> Callable[[Builder], Table]:
    """Declare the decorated function as the table of its name; see :class:`Table`."""
    return lambda build: Table(
        layer, build.__name__, tuple(grain), build, tuple(reads), **storage
    )


silver_table = partial(table, SILVER)
gold_table = partial(table, GOLD)


def governed_table(
    *,
    reads: Sequence[Table],
    grain: Sequence[str],
    rules: Sequence[Callable[..., Rule]],
    **storage: Any,
) -> Callable[[Builder], GovernedTable]:
    """Declare a Silver table that the decorated function standardises and ``rules`` correct."""

    def rules_under(policy: Policy) -> list[Rule]:
        return [_call_with_optional_policy(rule, (), policy) for rule in rules]

    def resolve(flagged: DataFrame, policy: Policy) -> DataFrame:
        return resolve_anomalies(flagged, rules_under(policy))

    def declare(standardise: Builder) -> GovernedTable:
        def flag(*inputs: DataFrame, policy: Policy) -> DataFrame:
            return flag_anomalies(
                _call_with_optional_policy(standardise, inputs, policy),
                rules_under(policy),
            )

        name = standardise.__name__
        flagged = Table(
            SILVER_FLAGGED, name, tuple(grain), flag, tuple(reads), **storage
        )
        return GovernedTable(SILVER, name, tuple(grain), resolve, (flagged,))

    return declare
