"""Schema definitions for the input tables."""

from collections.abc import Mapping, Sequence

DISMISSAL_ANSWER_COLUMN = "survey_dismissal_answer_1"
POSTED_DATE_COLUMN = "sugg_posted_date"

# Columns exported by the field system for every snapshot, in source order.
EXTRACT_COLUMNS = (
    "guid",
    "suggestion_external_id_vod__c",
    "record_type_name_vod__c",
    "sugg_posted_date",
    "sugg_expiry_date",
    "dismissal_date",
    "response_date",
    "sugg_completion_date",
    "adopted_vod__c",
    "actioned_vod__c",
    "dismissed_vod__c",
    "marked_as_complete_vod__c",
    "metric_group_sk",
    "prod_name",
    "sugg_name",
    "survey_dismissal_answer_1",
    "hcp_id",
    "rep_id",
    "rep_name",
    "salesforce_sk",
)
LINEAGE_COLUMN_TYPES = {
    "generated_date": "date",
    "source_file": "string",
    "row_no": "bigint",
}
SNAPSHOT_COLUMNS = (*EXTRACT_COLUMNS, *LINEAGE_COLUMN_TYPES)
OWNER_COLUMNS = ("country_code", "owner_name", "owner_email", "cc_emails", "role")
MARKET_NAME_COLUMNS = ("country_code", "country_name")
LABEL_COLUMNS = ("reason_text", "theme")


def build_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def build_string_ddl_schema(columns: Sequence[str]) -> str:
    return build_ddl_schema(dict.fromkeys(columns, "string"))


SNAPSHOTS_SCHEMA = f"{build_string_ddl_schema(EXTRACT_COLUMNS)}, {build_ddl_schema(LINEAGE_COLUMN_TYPES)}"
EXTRACT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
REPLIES_SCHEMA = (
    "reply_id bigint, received_at timestamp_ntz, reply_kind string, market string, "
    "brand string, page_no int, expected_count int, reply_text string"
)
REASON_LABELS_SCHEMA = f"{build_string_ddl_schema(LABEL_COLUMNS)}, survey_round bigint"
STORE_OBJECTS_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
REPORT_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, country string, start_date string, end_date string"
