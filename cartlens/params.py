"""Time parameters and thresholds of a panel run, in one frozen object.

Every operator takes a ``PanelParams``; nothing about one panel is hard-wired in the
operators themselves.  The defaults describe the household purchase panel the library
was written for (orders 2018-01 .. 2023-03, a feature cutoff on 2022-07-01 and a
next-quarter outcome window).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelParams:
    # lines on or after the cap are outside the panel
    cap_date: dt.date = dt.date(2023, 1, 1)
    # features may only read lines strictly before the cutoff
    cutoff_date: dt.date = dt.date(2022, 7, 1)
    # recency is measured to this day (the day before the cutoff)
    as_of_date: dt.date = dt.date(2022, 6, 30)
    # trailing window [trailing_start, cutoff) and lagged window [lag_start, trailing_start)
    trailing_start: dt.date = dt.date(2021, 7, 1)
    lag_start: dt.date = dt.date(2020, 7, 1)
    # outcome window [cutoff, outcome_end)
    outcome_end: dt.date = dt.date(2022, 10, 1)
    # calendar years analysed in trend tables
    first_year: int = 2018
    last_year: int = 2022
    # the year growth is measured from for growth_since
    growth_base_year: int = 2020
    # households whose first purchase is on or after this date form the new cohort
    new_cohort_date: dt.date = dt.date(2020, 1, 1)
    # number of value groups and which of them are compared
    n_groups: int = 10
    top_group: int = 1
    bottom_groups: tuple[int, ...] = (6, 7, 8, 9, 10)
    mid_groups: tuple[int, ...] = (6, 7, 8, 9)
    # minimum segment size for over-index and risk tables, and for the share ranking
    min_support: int = 30
    min_support_share: int = 50
    # answer treated as missing in segment tables
    sentinel: str = "Prefer not to say"
    # unknown bucket of the category map
    unknown_category: str = "Other / Unknown"
    # recency cap in days
    recency_cap_days: int = 365
    # seeds and replicate counts of the resampling operators
    seed: int = 42
    shuffle_seed: int = 123
    n_replicates: int = 1000
    n_permutations: int = 50
    # model regularisation: inverse strength C of the L2 penalty
    inverse_regularisation: float = 1.0

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def growth_years(self) -> int:
        return self.last_year - self.first_year


@dataclass(frozen=True)
class LineColumns:
    """Names of the columns of a transaction-line table.

    Operators read lines through :func:`cartlens.sources.purchases.canonical_lines`,
    so any (entity, date, amount, category) table can be analysed by naming its columns.
    """

    entity: str = "household_id"
    date: str = "order_date"
    amount: str = "line_value"
    category: str = "category"


@dataclass(frozen=True)
class ModelFeatures:
    """Feature list of the drop-off model in the order the model table uses."""

    names: tuple[str, ...] = field(
        default=(
            "gmv_trailing_12m",
            "gmv_trailing_24m_lag12m",
            "gmv_trend",
            "line_items_trailing_12m",
            "aov_trailing_12m",
            "recency_days",
            "n_distinct_categories_trailing_12m",
            "aov_slope",
        )
    )


DEFAULT_PARAMS = PanelParams()
DEFAULT_COLUMNS = LineColumns()
MODEL_FEATURES = ModelFeatures().names
