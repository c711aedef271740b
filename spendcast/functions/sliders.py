"""Value validation and label-to-channel mapping for the planning app's budget sliders."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.channels import BUDGET_COLUMNS

# Sliders range from 0 to 100 in steps of 5.
SLIDER_MAX = 100
SLIDER_STEP = 5
SLIDER_VALUES = range(0, SLIDER_MAX + 1, SLIDER_STEP)


def is_valid_slider_value(budget: Column) -> Column:
    """Return whether the budget is a valid slider value; never null."""
    return (
        budget.isNotNull() & budget.between(0, SLIDER_MAX) & (budget % SLIDER_STEP == 0)
    )


def has_valid_slider_values() -> Column:
    """Return whether every budget column in a row is a valid slider value; never null."""
    return reduce(
        operator.and_, (is_valid_slider_value(F.col(name)) for name in BUDGET_COLUMNS)
    )


def total_budget() -> Column:
    """Return the sum of a row's budget columns."""
    return reduce(operator.add, map(F.col, BUDGET_COLUMNS))


def label_to_code(label: Column | str) -> Column:
    """Turn a label such as 'Search engine' into its code, by removing plain spaces and upper-casing."""
    return F.upper(F.replace(label, F.lit(" "), F.lit("")))
