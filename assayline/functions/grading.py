"""Rule expressions: health grades, alert levels and status checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.config import ACCEPTED_STATUSES, AnomalyRules, HealthRules


def health_grade(errors: Column, temp: Column, vibration: Column, availability: Column,
                 rules: HealthRules = HealthRules()) -> Column:
    """First matching rule wins; a comparison with NULL never matches."""
    return (
        F.when(errors > 0, "critical")
        .when(temp > rules.critical_temp, "critical")
        .when(temp > rules.warning_temp, "warning")
        .when(vibration > rules.warning_vibration, "warning")
        .when(availability < rules.min_availability, "warning")
        .otherwise("healthy")
    )


def grade_severity(grade: Column) -> Column:
    """Orders grades: critical 2, warning 1, healthy 0."""
    return F.when(grade == "critical", 2).when(grade == "warning", 1).otherwise(0)


def alert_level(severity: Column, rules: AnomalyRules = AnomalyRules()) -> Column:
    """Critical at or above the configured severity, warning at 1, otherwise info."""
    return (
        F.when(severity >= rules.critical_at, "critical")
        .when(severity == 1, "warning")
        .otherwise("info")
    )


def is_status(status: Column, value: str) -> Column:
    """Exact status test that is false, never NULL, for a NULL status."""
    return F.coalesce(status == F.lit(value), F.lit(False))


def status_accepted(status: Column) -> Column:
    """True for the accepted statuses and for NULL (which the checks let pass)."""
    return status.isNull() | status.isin(*ACCEPTED_STATUSES)
