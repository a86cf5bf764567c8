"""Column expressions: CRM ids, tracker times, fiscal calendar, versions, URLs, personal-data
patterns, banding, rule classification, enum decoding and name slugs."""

from fathom.functions.columns import (
    bucketize,
    classify_by_rules,
    clean_page_path,
    clean_sales_segment,
    crm_id_18,
    decode_enum,
    epoch_to_ntz,
    fiscal_year,
    is_ip_address,
    month_start,
    months_apart,
    negative_to_null,
    open_end,
    parse_tracker_time,
    slug,
    url_param,
    version_key,
)

__all__ = [
    "bucketize", "classify_by_rules", "clean_page_path", "clean_sales_segment", "crm_id_18", "decode_enum",
    "epoch_to_ntz", "fiscal_year", "is_ip_address", "month_start", "months_apart", "negative_to_null", "open_end",
    "parse_tracker_time", "slug", "url_param", "version_key",
]
