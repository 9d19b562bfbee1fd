"""The enriched reporting table: each staged transaction with user, box and partner
attributes, local times and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.labels import default_if_null, flag_label, fold_category
from sluice.functions.time import duration_minutes, local_datetime
from sluice.plans import specs

ENRICHED_COLUMNS = [
    "ta_id", "name", "box_city", "region", "username", "group_name", "vp_status",
    "ta_start_time_wib", "ta_end_time_wib", "updated_at", "duration_minute",
    "ta_uco_volume", "ta_slops_volume", "ta_uco_weight", "ta_slops_weight", "uco_approved",
    "amount", "bonus", "fare", "total_amount", "method", "density", "detail_transaction",
    "box_brand_partner", "alcohol_level", "box_postcode", "full_name", "user_type", "email",
    "phone_number", "user_city", "user_postcode", "user_region", "referral_code",
    "partner_account", "contact_legal_name", "box_model", "user_type_apps", "referral_code_user",
]

_TX = [
    "ta_id", "box_id", "user_id", "ta_start_time", "ta_end_time", "updated_at",
    "ta_uco_volume", "ta_slops_volume", "ta_uco_weight", "ta_slops_weight", "uco_approved",
    "amount", "bonus", "fare", "total_amount", "method", "density", "detail_transaction",
    "box_brand_partner", "alcohol_level", "user_brand_partner",
]
_USER = {
    "ta_id": "ta_id", "username": "username", "full_name": "full_name", "user_type": "user_type",
    "email": "email", "phone_number": "phone_number", "city": "user_city",
    "postcode": "user_postcode", "region": "user_region", "referral_code": "referral_code",
}
_BOX = {
    "box_id": "_box_key", "name": "name", "city": "box_city", "region": "region",
    "group_name": "group_name", "postcode": "box_postcode", "model": "box_model",
}
# What the reporting table takes from a box and from a partner.
REPORTED_BOX_COLUMNS = [c for c in _BOX if c != "box_id"]
REPORTED_PARTNER_COLUMNS = ["partner_type_volume_partner", "partner_account", "contact_legal_name"]


def _side(df: DataFrame, mapping: dict) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _joined_base(transactions: DataFrame, users: DataFrame, boxes: DataFrame) -> DataFrame:
    """Left joins from transactions: users on ``ta_id`` and boxes on ``box_id`` (partners
    follow on ``user_id = user__id``). NULL keys never match, so every transaction row
    survives.

    Both transaction sides come out of a shuffle on ``ta_id``, so their join reuses that
    partitioning. Boxes and partners are dimensions: adaptive execution broadcasts them
    when their measured size is under the threshold and otherwise sort-merge joins them,
    splitting a hot box or user partition when it is skewed.
    """
    t = transactions.select(*_TX)
    u = _side(users, _USER)
    b = _side(boxes, _BOX)
    return t.join(u, "ta_id", "left").join(b, F.col("box_id") == F.col("_box_key"), "left")


def _finish(j: DataFrame, vp_flag, partner_account, contact_legal_name) -> DataFrame:
    start = local_datetime(F.col("ta_start_time"))
    end = local_datetime(F.col("ta_end_time"))
    out = {
        "ta_id": F.col("ta_id"),
        "name": F.col("name"),
        "box_city": F.col("box_city"),
        "region": F.col("region"),
        "username": F.col("username"),
        "group_name": F.col("group_name"),
        "vp_status": flag_label(vp_flag),
        "ta_start_time_wib": start,
        "ta_end_time_wib": end,
        "updated_at": local_datetime(F.col("updated_at")),
        "duration_minute": duration_minutes(F.col("ta_start_time"), F.col("ta_end_time")),
        "user_type_apps": fold_category(
            F.col("user_brand_partner"), specs.OWN_APP_BRANDS, specs.OWN_APP_LABEL
        ),
        "referral_code_user": default_if_null(F.col("referral_code"), specs.NO_REFERRAL_LABEL),
        "partner_account": partner_account,
        "contact_legal_name": contact_legal_name,
    }
    return j.select(*[out.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS])


def enriched_transactions(
    transactions: DataFrame, users: DataFrame, boxes: DataFrame, partners: DataFrame
) -> DataFrame:
    """The reporting table: one row per transaction and matching user, box and partner.

    A user owning two partner profiles appears twice, as the partner join is on the
    partner's user id rather than its key.
    """
    j = _joined_base(transactions, users, boxes)
    p = partners.select(
        F.col("user__id").alias("_partner_user"),
        F.col("partner_type_volume_partner").alias("_vp"),
        F.col("partner_account").alias("_partner_account"),
        F.col("contact_legal_name").alias("_contact_legal_name"),
    )
    j = j.join(p, F.col("user_id") == F.col("_partner_user"), "left")
    return _finish(j, F.col("_vp"), F.col("_partner_account"), F.col("_contact_legal_name"))


def deposits(
    transactions: DataFrame, users: DataFrame, boxes: DataFrame, partners: DataFrame
) -> DataFrame:
    """The reporting table reduced to one row per ``ta_id``.

    Rows of one transaction differ only in partner columns; ``vp_status`` is ``Yes`` when
    any of its partners is a volume partner. Partners are pre-aggregated per user before
    the join, so no row is multiplied and then collapsed again. Partner columns that
    would differ between rows are NULL here.
    """
    j = _joined_base(transactions, users, boxes)
    p = (
        partners.where(F.col("user__id").isNotNull())
        .groupBy(F.col("user__id").alias("_partner_user"))
        .agg(F.max(F.coalesce(F.col("partner_type_volume_partner"), F.lit(False))).alias("_vp"))
    )
    j = j.join(p, F.col("user_id") == F.col("_partner_user"), "left")
    none = F.lit(None).cast("string")
    return _finish(j, F.col("_vp"), none, none)
