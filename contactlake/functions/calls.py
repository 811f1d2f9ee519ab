"""Per-call reporting rules as column expressions.

Each function maps the columns of one loaded call to one reporting value.
Comparisons are exact: case-sensitive and untrimmed, and a NULL text fails
every test, which is how the reporting table has always been built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactlake.rules import DEFAULT_RULES, CallRules


def month_key(day: Column) -> Column:
    """Six-character ``yyyyMM`` of a date; NULL stays NULL."""
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def half_hour_slot(seconds: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """``HH:00`` for minutes 0-29, ``HH:30`` for 30-59; NULL stays NULL."""
    slot_minutes = rules.slot_s // 60
    hour = F.floor(seconds / 3600)
    start = F.floor((seconds % 3600) / rules.slot_s) * slot_minutes
    two_digits = [F.lpad(part.cast("int").cast("string"), 2, "0") for part in (hour, start)]
    return F.concat(two_digits[0], F.lit(":"), two_digits[1])


def opening_hours_flag(seconds: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """``OK`` when the hour is within opening hours, ``NO_OK`` otherwise (NULL too)."""
    hour = F.floor(seconds / 3600)
    return F.when(hour.between(rules.open_hour_first, rules.open_hour_last), rules.open_label).otherwise(
        rules.closed_label
    )


def campaign(mode: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """First campaign label contained in the call mode, else the catch-all."""
    return F.coalesce(*[F.when(mode.contains(k), F.lit(k)) for k in rules.campaigns], F.lit(rules.other_campaign))


def direction(mode: Column, call_type: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """Inbound only when the mode says so and the call type equals it."""
    inbound = mode.contains(rules.inbound) & (call_type == rules.inbound)
    return F.when(inbound, rules.inbound).otherwise(rules.outbound)


def reason(value: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """The placeholder reason becomes the default reason; NULL stays NULL."""
    return F.when(value == rules.placeholder, rules.default_reason).otherwise(value)


def subreason(value: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """The placeholder sub-reason becomes the default sub-reason; NULL stays NULL."""
    return F.when(value == rules.placeholder, rules.default_subreason).otherwise(value)


def customer_type(value: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """The label after the code prefix, at most 15 characters (``''`` if none)."""
    return F.substring(value, rules.customer_type_start, rules.customer_type_length)


def handled(state: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    return state.isin(*rules.handled_states)


def service_level_label(state: Column, wait_s: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    h = handled(state, rules)
    return (
        F.when(h & (wait_s < rules.service_level_wait_s), rules.in_level)
        .when(h & (wait_s >= rules.service_level_wait_s), rules.out_of_level)
        .otherwise(rules.not_applicable)
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def service_level_flag(state: Column, wait_s: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    return flag(handled(state, rules) & (wait_s < rules.service_level_wait_s))


def handle_target_flag(state: Column, total_s: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    return flag(handled(state, rules) & (total_s < rules.handle_target_total_s))


def answered_flag(state: Column, agent: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """Answered: the answered state with any agent, ``''`` included."""
    return flag((state == rules.answered_state) & agent.isNotNull())


def abandoned_flag(state: Column, agent: Column, rules: CallRules = DEFAULT_RULES) -> Column:
    """Abandoned: the abandoned state with no agent (NULL or ``''``)."""
    return flag((state == rules.abandoned_state) & (F.coalesce(agent, F.lit("")) == ""))


def handle_seconds(total_s: Column, wait_s: Column) -> Column:
    """Total minus wait, each 0 when unknown; can be negative."""
    return (F.coalesce(total_s, F.lit(0)) - F.coalesce(wait_s, F.lit(0))).cast("int")


def wait_seconds(wait_s: Column) -> Column:
    return F.coalesce(wait_s, F.lit(0)).cast("int")
