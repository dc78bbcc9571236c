"""Combine the predictions of the three models into a single ensemble decision.

The expressions read the unrounded columns ``rf_score``, ``xgb_score`` and ``iso_flag``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    lit,
    when,
)

# Model display names used in reasons and reports, mapped to their score columns.
CLASSIFIER_SCORE_COLUMNS = {"RandomForest": "rf_score", "XGBoost": "xgb_score"}
ANOMALY_MODEL = "IsolationForest"


def max_classifier_score() -> Column:
    return greatest(*CLASSIFIER_SCORE_COLUMNS.values())


def round_score(score: Column | str) -> Column:
    """Round a score or metric half to even to four decimal places, for storage and display."""
    return bround(score, 4)


@dataclass(frozen=True)
class Ensemble:
    """Flags a transfer when either classifier's score reaches ``threshold``, or ``gate`` for an anomaly."""

    threshold: float = 0.5
    gate: float = 0.3

    def decision(self) -> Column:
        """Return whether the transfer is flagged. Unscored transfers are not flagged."""
        return coalesce(
            (max_classifier_score() >= self.threshold) | self._passes_gate(), lit(False)
        )

    def confidence(self) -> Column:
        """Return the highest classifier score, raised to at least ``gate`` for an anomaly. Null if unscored."""
        return round_score(
            greatest(max_classifier_score(), when(col("iso_flag"), self.gate))
        )

    def reason(self) -> Column:
        """The models that fired, as in ``XGBoost(0.77) + IsolationForest(anomaly)``, or ``none``."""
        reasons = [
            when(
                col(score_col) >= self.threshold,
                format_string(f"{name}(%.2f)", bround(score_col, 2)),
            )
            for name, score_col in CLASSIFIER_SCORE_COLUMNS.items()
        ]
        reasons.append(when(self._passes_gate(), f"{ANOMALY_MODEL}(anomaly)"))
        return when(self.decision(), concat_ws(" + ", *reasons)).when(
            max_classifier_score().isNotNull(), "none"
        )

    def _passes_gate(self) -> Column:
        return col("iso_flag") & (max_classifier_score() >= self.gate)
