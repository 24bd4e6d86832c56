"""Failed desk commands labelled by their server error message and counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def label_error_message(message: Column) -> Column:
    """Label a server error message.  Rules, first match winning:

    * 'không đúng loại phòng' or 'khong dung loai phong' (any case) -> room_type_mismatch;
    * 'DatPhong' or 'FOREIGN KEY' (exact case) -> unknown_booking;
    * 'hóa đơn' or 'hoa don' (any case) -> no_invoice;
    * 'dịch vụ' or 'dich vu' (any case) -> unknown_service;
    * 'permission' or 'denied' (any case) -> permission_denied;
    * anything else -> other.
    """
    low = F.lower(message)

    def has(text: Column, *needles: str) -> Column:
        out = None
        for n in needles:
            c = F.contains(text, F.lit(n))
            out = c if out is None else out | c
        return F.coalesce(out, F.lit(False))

    return (
        F.when(has(low, "không đúng loại phòng", "khong dung loai phong"), "room_type_mismatch")
        .when(has(message, "DatPhong", "FOREIGN KEY"), "unknown_booking")
        .when(has(low, "hóa đơn", "hoa don"), "no_invoice")
        .when(has(low, "dịch vụ", "dich vu"), "unknown_service")
        .when(has(low, "permission", "denied"), "permission_denied")
        .otherwise("other")
    )


def error_breakdown(errors: DataFrame, requests: DataFrame) -> DataFrame:
    """Count failed requests per command and label; each counts once, however often its error was delivered.

    A failure whose request is unknown has a null command; a missing message is labelled ``other``.
    """
    commands = requests.select("request_id", "command").distinct()
    failed = errors.select("request_id", "message").distinct().join(commands, "request_id", "left")
    return failed.groupBy("command", label_error_message(F.col("message")).alias("label")).agg(
        F.count(F.lit(1)).alias("failures"))


ERROR_BREAKDOWN_SQL = """
WITH e AS (SELECT DISTINCT request_id, message FROM command_errors),
r AS (SELECT DISTINCT request_id, command FROM requests)
SELECT command, CASE
    WHEN lower(message) LIKE '%không đúng loại phòng%' OR lower(message) LIKE '%khong dung loai phong%' THEN 'room_type_mismatch'
    WHEN message LIKE '%DatPhong%' OR message LIKE '%FOREIGN KEY%' THEN 'unknown_booking'
    WHEN lower(message) LIKE '%hóa đơn%' OR lower(message) LIKE '%hoa don%' THEN 'no_invoice'
    WHEN lower(message) LIKE '%dịch vụ%' OR lower(message) LIKE '%dich vu%' THEN 'unknown_service'
    WHEN lower(message) LIKE '%permission%' OR lower(message) LIKE '%denied%' THEN 'permission_denied'
    ELSE 'other' END AS label, COUNT(*) AS failures
FROM e LEFT JOIN r USING (request_id) GROUP BY ALL
"""
