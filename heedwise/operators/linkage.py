"""Connected components of suggestions linked by reissue and of reps linked by shared customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.functions.text import empty_to_null, strip
from heedwise.operators.components import group_linked_members


def find_reissue_clusters(snapshots: DataFrame) -> DataFrame:
    """Cluster GUIDs linked, directly or transitively, by a shared external ID in any snapshot."""
    external_id = empty_to_null(strip("suggestion_external_id_vod__c"))
    edges = snapshots.filter("guid != ''").select(
        F.col("guid").alias("member"), external_id.alias("link")
    )
    return group_linked_members(edges).selectExpr(
        "member AS guid",
        "leader AS cluster_guid",
        "members AS cluster_size",
        "links AS external_ids",
    )


def find_coverage_groups(clean_df: DataFrame) -> DataFrame:
    """Group reps who share customers. Each customer belongs to one group, so reach is additive across groups."""
    edges = clean_df.filter("rep_id != '' AND hcp_id != ''").selectExpr(
        "rep_id AS member", "hcp_id AS link"
    )
    return group_linked_members(edges).selectExpr(
        "member AS rep_id",
        "leader AS group_rep_id",
        "members AS group_reps",
        "links AS group_customers",
        "rows AS group_suggestions",
    )
