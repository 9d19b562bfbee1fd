"""Field specs of the three feeds: JSON path, staged column, conversion.

Each entry is ``(column, path, kind, mode)``. ``kind`` is ``string``, ``key`` (string with
Unicode white space trimmed at both ends), ``double``, ``bigint``, ``boolean`` or
``timestamp``; ``mode`` is ``safe`` (bad text gives NULL) or ``strict`` (bad text fails the
job) and matters only for typed kinds. Paths are case-sensitive; the staged column order
is the table's column order. The quirks are deliberate and kept as the reporting layer
expects them: ``alcohol_level`` and ``carbon_level`` stay text, a box's ``number`` is a
double, box and partner times are named ``createdat``/``updatedat``, and a partner's
``user_id`` and ``user__id`` are different fields.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    column: str
    path: str
    kind: str = "string"
    mode: str = "safe"


def _fields(*rows: tuple) -> tuple[Field, ...]:
    return tuple(Field(*row) for row in rows)


# Transactions feed (one document per transaction version).
TRANSACTION_FIELDS = _fields(
    ("_id", "_id"),
    ("box_id", "boxId"),
    ("user_id", "TA_USER_ID"),
    ("ta_id", "TA_ID", "key"),
    ("ta_start_time", "TA_Start_Time", "timestamp", "strict"),
    ("ta_end_time", "TA_End_Time", "timestamp", "strict"),
    ("created_at", "createdAt", "timestamp", "strict"),
    ("updated_at", "updatedAt", "timestamp", "strict"),
    ("ta_uco_volume", "TA_UCO_Volume", "double"),
    ("ta_slops_volume", "TA_Slops_Volume", "double"),
    ("ta_uco_weight", "TA_UCO_Weight", "double"),
    ("ta_slops_weight", "TA_Slops_Weight", "double"),
    ("uco_approved", "UCO_Approved", "boolean"),
    ("amount", "amount", "double"),
    ("address_detail", "address.address"),
    ("city", "address.city"),
    ("country", "address.country"),
    ("postcode", "address.postcode"),
    ("bonus", "bonus", "double"),
    ("total_amount", "totalAmount", "double"),
    ("method", "method"),
    ("alcohol_level", "extraData.alcohol_level"),
    ("carbon_level", "extraData.carbon_level"),
    ("density", "extraData.density", "double"),
    ("density_blackbox", "extraData.density_blackbox", "double"),
    ("density_config", "extraData.density_config", "double"),
    ("detail_transaction", "extraData.detail_transaction"),
    ("fare", "fare", "double"),
    ("admin_id", "admin_id"),
    ("uco_price_per_liter", "uco_price_per_liter", "double"),
    ("user_brand_partner", "slug.user_brand_partner"),
    ("box_brand_partner", "slug.box_brand_partner"),
)

# Users embedded in a transaction: document-level fields, then fields of each element
# of the document's ``user`` array.
USER_ARRAY_PATH = "user"
USER_DOCUMENT_FIELDS = _fields(
    ("_id", "_id"),
    ("ta_id", "TA_ID", "key"),
    ("created_at", "createdAt", "timestamp", "strict"),
    ("updated_at", "updatedAt", "timestamp", "strict"),
)
USER_ELEMENT_FIELDS = _fields(
    ("full_name", "name"),
    ("username", "username"),
    ("user_type", "user_type"),
    ("email", "email"),
    ("phone_number", "phone.number"),
    ("address", "address"),
    ("city", "city"),
    ("postcode", "postcode"),
    ("region", "region"),
    ("country", "country"),
    ("currency", "currency"),
    ("referral_code", "referral_code"),
)
USER_COLUMNS = (
    ["_id", "ta_id"]
    + [f.column for f in USER_ELEMENT_FIELDS]
    + ["created_at", "updated_at", "ingested_at"]
)

# Box status polls. Every conversion is lenient.
BOX_FIELDS = _fields(
    ("box_id", "id"),
    ("name", "name"),
    ("model", "model"),
    ("status", "status"),
    ("gpsLatitude", "gpsLatitude", "double"),
    ("gpsLongitude", "gpsLongitude", "double"),
    ("ucohold", "lUCOHold", "double"),
    ("slopshold", "lSlopsHold", "double"),
    ("createdat", "createdAt", "timestamp"),
    ("updatedat", "updatedAt", "timestamp"),
    ("chambertemp", "chamberTemp", "double"),
    ("capacity_uco", "capacity.uco", "double"),
    ("capacity_slops", "capacity.slops", "double"),
    ("capacity_limit", "capacity.uco_limit", "double"),
    ("address", "address"),
    ("dashcollectionpoint", "dashCollectionPoint", "boolean"),
    ("isopen", "isOpen", "boolean"),
    ("group_id", "group"),
    ("group_name", "group_name"),
    ("internal_id", "internal_id"),
    ("number", "number", "double"),
    ("lastused", "lastUsed", "timestamp"),
    ("leakage", "leakage", "boolean"),
    ("city", "city"),
    ("region", "region"),
    ("postcode", "postcode"),
    ("box_state", "box_state"),
)
# The box's error array; messages and codes of its elements are joined into text.
BOX_ERROR_ARRAY_PATH = "box_error_message"
BOX_ERROR_SEPARATOR = " | "
BOX_COLUMNS = [f.column for f in BOX_FIELDS] + ["box_error_messages", "box_error_code"]
# Columns whose change opens a new version in the box status history.
BOX_HISTORY_CHECK_COLUMNS = ("status", "box_error_code", "box_error_messages")

# Partner profiles. Every typed conversion is strict.
PARTNER_FIELDS = _fields(
    ("_id", "_id"),
    ("user_id", "user_id"),
    ("partner_account", "partner_account"),
    ("is_fixed_price", "is_fixed_price", "boolean", "strict"),
    ("fixed_price", "fixed_price", "bigint", "strict"),
    ("bonus_enabled", "bonus_enabled", "boolean", "strict"),
    ("direct_payment_enabled", "direct_payment_enabled", "boolean", "strict"),
    ("expected_volume", "expected_volume", "double", "strict"),
    ("total_collected_volume", "total_collected_volume", "double", "strict"),
    ("partner_configuration_id", "partner_configuration_id"),
    ("country_code", "country_code"),
    ("createdat", "createdAt", "timestamp", "strict"),
    ("updatedat", "updatedAt", "timestamp", "strict"),
    ("version_", "__v", "bigint", "strict"),
    ("partner_type_volume_partner", "partner_type.volume_partner", "boolean", "strict"),
    ("partner_type_user_partner", "partner_type.user_partner", "boolean", "strict"),
    ("partner_type_location_partner", "partner_type.location_partner", "boolean", "strict"),
    ("partner_id", "partner_id"),
    ("partner_referral_id", "partner_referral_id"),
    ("partner_user_volume_id", "partner_user_volume_id"),
    ("partner_location_id", "partner_location_id"),
    ("contact_entity_type", "contact.entity_type"),
    ("contact_sector_type", "contact.sector_type"),
    ("contact_legal_name", "contact.legal_name"),
    ("contact_contact_name", "contact.contact_name"),
    ("contact_contact_address", "contact.contact_address"),
    ("contact_contact_country", "contact.contact_country"),
    ("contact_contact_region", "contact.contact_region"),
    ("contact_contact_city", "contact.contact_city"),
    ("contact_contact_postalcode", "contact.contact_postalcode"),
    ("contact_contact_longitude", "contact.contact_longitude", "double", "strict"),
    ("contact_contact_latitude", "contact.contact_latitude", "double", "strict"),
    ("contact_contact_email", "contact.contact_email"),
    ("contact_contact_phone", "contact.contact_phone"),
    ("contact_contact_ktp", "contact.contact_ktp"),
    ("contact_contact_ktp_encrypted", "contact.contact_ktp_encrypted"),
    ("contact_contact_npwp", "contact.contact_npwp"),
    ("contact_contact_npwp_encrypted", "contact.contact_npwp_encrypted"),
    ("contact_sustainability_report_email", "contact.sustainability_report_email"),
    ("contact_monthly_report_email", "contact.monthly_report_email"),
    ("payment_bank_name", "payment.bank_name"),
    ("payment_bank_account_number", "payment.bank_account_number"),
    ("payment_bank_account_number_encrypted", "payment.bank_account_number_encrypted"),
    ("payment_bank_account_name", "payment.bank_account_name"),
    ("payment_country", "payment.country"),
    ("language", "language"),
    ("events", "events", "bigint", "strict"),
    ("reports", "reports", "bigint", "strict"),
    ("active", "active", "boolean", "strict"),
    ("disableAt", "disableAt", "timestamp", "strict"),
    ("balance_mistake", "balance_mistake", "double", "strict"),
    ("partner_types", "partner_types"),
    ("user__id", "user._id"),
    ("user_name", "user.name"),
    ("user_username", "user.username"),
    ("user_currency", "user.currency"),
    ("user_referral_code", "user.referral_code"),
    ("collected_volume", "collected_volume", "double", "strict"),
)

# Brands of the service's own apps, folded into one label in the reporting table.
OWN_APP_BRANDS = ("artotel", "greenbooks")
OWN_APP_LABEL = "ucollectapps"
NO_REFERRAL_LABEL = "no referral code"

# Lookbacks and merge bounds of incremental runs.
TRANSACTION_ARRIVAL_LOOKBACK_HOURS = 3
BOX_ARRIVAL_LOOKBACK_HOURS = 24
PARTNER_ARRIVAL_LOOKBACK_HOURS = 24
UPDATE_LOOKBACK_HOURS = 12
STAGING_MERGE_BOUND_HOURS = 12
REPORTING_MERGE_BOUND_HOURS = 24
# The next API window starts this many minutes before the newest staged update.
CURSOR_OVERLAP_MINUTES = 10
# The API window starts here when nothing is staged yet.
DEFAULT_CURSOR_START = "2026-01-01T00:00:00"
