"""Per-row Column rules.  Each function takes and returns ``Column``s, so the
rules compose into one projection that Spark compiles into generated code."""

from dialmart.functions.campaigns import (
    campaign_type, contact_method, day_category, is_conversion, season,
    successful_duration, with_campaign_features,
)
from dialmart.functions.rounding import round_ratio
from dialmart.functions.scores import (
    effectiveness_rating, estimated_roi, profitability_score,
    segment_classification, segment_effectiveness, strategy_recommendation,
    target_segment,
)
from dialmart.functions.segments import (
    age_segment, contact_priority, customer_segment, education_segment,
    financial_risk, job_segment, marital_segment, with_segments,
)

__all__ = [
    "age_segment", "campaign_type", "contact_method", "contact_priority",
    "customer_segment", "day_category", "education_segment",
    "effectiveness_rating", "estimated_roi", "financial_risk", "is_conversion",
    "job_segment", "marital_segment", "profitability_score", "round_ratio",
    "season", "segment_classification", "segment_effectiveness",
    "strategy_recommendation", "successful_duration", "target_segment",
    "with_campaign_features", "with_segments",
]
