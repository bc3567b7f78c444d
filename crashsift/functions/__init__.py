"""Column expressions: text cleaning, code coercion and delta-V arithmetic."""

from crashsift.functions.text import clean_text, as_text
from crashsift.functions.numeric import (
    as_code,
    as_measure,
    case_url,
    edr_component,
    edr_resultant,
    is_edr_sentinel,
    is_related_event,
    kmh_to_mph,
    valid_cdc_dv,
)

__all__ = [
    "as_code",
    "as_measure",
    "as_text",
    "case_url",
    "clean_text",
    "edr_component",
    "edr_resultant",
    "is_edr_sentinel",
    "is_related_event",
    "kmh_to_mph",
    "valid_cdc_dv",
]
