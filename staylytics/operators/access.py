"""Desk users' roles and the application features they may use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Database role names (compared trimmed and lower-case) that grant each desk role.
ROLE_NAMES = {
    "receptionist": ("role_letan", "role_ks_letan"),
    "cashier": ("role_thungan", "role_ks_thungan"),
    "accountant": ("role_ketoan", "role_ks_ketoan"),
    "manager": ("role_quanly", "role_ks_quanly"),
}

# Primary role precedence: the first role a user holds in this order wins.
ROLE_PRECEDENCE = ("manager", "accountant", "cashier", "receptionist")

# Application pages each primary role opens, in menu order.
ROLE_FEATURES = {
    "receptionist": [
        "Trang chủ",
        "Khách hàng",
        "Tạo đặt phòng",
        "Tìm phòng trống",
        "Phân phòng",
        "Huỷ đặt phòng",
        "Check-in / Check-out",
    ],
    "cashier": [
        "Trang chủ",
        "Lập hóa đơn",
        "Thêm dịch vụ",
        "Thanh toán",
        "Hóa đơn tổng hợp",
    ],
    "accountant": [
        "Trang chủ",
        "Công nợ",
        "Lịch sử thanh toán",
        "AuditLog",
    ],
    "manager": [
        "Dashboard",
        "Báo cáo doanh thu",
        "Khách hàng thân thiết",
        "Hóa đơn tổng hợp",
        "Lịch sử thanh toán",
        "AuditLog",
    ],
}


def effective_roles(requests: DataFrame) -> DataFrame:
    """Per distinct user: four role flags folded over all their requests, and the primary role.

    Flags are computed per request with a higher-order ``exists`` over the role array and then
    OR-ed per user, so a user with a huge share of requests is combined map-side.
    """
    def holds(names: tuple[str, ...]):
        return F.exists(F.col("roles"), lambda r: F.lower(F.trim(r)).isin(*names))

    flags = requests.select("user_name", *[
        F.coalesce(holds(names), F.lit(False)).alias(f"is_{role}") for role, names in ROLE_NAMES.items()])
    folded = flags.groupBy("user_name").agg(*[F.bool_or(f"is_{r}").alias(f"is_{r}") for r in ROLE_NAMES])
    role = None
    for r in ROLE_PRECEDENCE:
        role = F.when(F.col(f"is_{r}"), r) if role is None else role.when(F.col(f"is_{r}"), r)
    return folded.select("user_name", "is_receptionist", "is_cashier", "is_accountant", "is_manager",
                         role.alias("role"))


EFFECTIVE_ROLES_SQL = """
WITH f AS (SELECT user_name,
  bool_or(COALESCE(list_bool_or(list_transform(roles, lambda r: lower(trim(r)) IN ('role_letan', 'role_ks_letan'))), false)) AS is_receptionist,
  bool_or(COALESCE(list_bool_or(list_transform(roles, lambda r: lower(trim(r)) IN ('role_thungan', 'role_ks_thungan'))), false)) AS is_cashier,
  bool_or(COALESCE(list_bool_or(list_transform(roles, lambda r: lower(trim(r)) IN ('role_ketoan', 'role_ks_ketoan'))), false)) AS is_accountant,
  bool_or(COALESCE(list_bool_or(list_transform(roles, lambda r: lower(trim(r)) IN ('role_quanly', 'role_ks_quanly'))), false)) AS is_manager
  FROM requests GROUP BY user_name)
SELECT *, CASE WHEN is_manager THEN 'manager' WHEN is_accountant THEN 'accountant'
               WHEN is_cashier THEN 'cashier' WHEN is_receptionist THEN 'receptionist' END AS role
FROM f
"""


def role_access(roles: DataFrame) -> DataFrame:
    """One row per user and feature their primary role opens, in menu order (users without a
    role get none).  The feature lists are a constant map exploded per user; no join."""
    menus = F.create_map(*[x for role, feats in ROLE_FEATURES.items()
                           for x in (F.lit(role), F.array(*[F.lit(f) for f in feats]))])
    return roles.where(F.col("role").isNotNull()).select(
        "user_name", "role", F.posexplode(F.try_element_at(menus, F.col("role"))).alias("position", "feature")
    ).select("user_name", "role", (F.col("position") + 1).cast("int").alias("position"), "feature")


# Application page on which each desk command is submitted.
COMMAND_FEATURES = {
    "create_customer": "Khách hàng",
    "create_booking": "Tạo đặt phòng",
    "assign_room": "Phân phòng",
    "cancel_booking": "Huỷ đặt phòng",
    "check_in": "Check-in / Check-out",
    "check_out": "Check-in / Check-out",
    "create_invoice": "Lập hóa đơn",
    "post_room_charge": "Lập hóa đơn",
    "post_service_usage": "Thêm dịch vụ",
    "record_payment": "Thanh toán",
}


def denied_requests(requests: DataFrame, access: DataFrame) -> DataFrame:
    """Distinct requests whose user's primary role does not open the command's page."""
    pages = F.create_map(*[F.lit(x) for pair in COMMAND_FEATURES.items() for x in pair])
    req = requests.select("request_id", "user_name", "command").distinct().select(
        "request_id", "user_name", "command", F.try_element_at(pages, F.col("command")).alias("feature"))
    return req.join(access.select("user_name", "feature"), ["user_name", "feature"], "left_anti").select(
        "request_id", "user_name", "command", F.lit("permission_denied").alias("reason"))
