"""Built-in default catalogues used when a catalogue is empty or a value is missing.

The values below are the hotel application's published defaults; they must stay exactly as
listed for prices and capacities to agree with the desk application.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.sources.schemas import SCHEMAS

# Default room types: id, name, maximum guests, list price in dong.
DEFAULT_ROOM_TYPES = [
    (1, "Standard", 2, 600000),
    (2, "Superior", 2, 750000),
    (3, "Deluxe", 3, 950000),
    (4, "Premier", 3, 1150000),
    (5, "Executive", 3, 1400000),
    (6, "Junior Suite", 4, 1600000),
    (7, "Suite", 4, 1900000),
    (8, "Family", 5, 2100000),
    (9, "Connecting Room", 5, 2300000),
    (10, "VIP Room", 4, 2800000),
]

# Capacity and price for a room type id that is in neither the table nor the defaults.
FALLBACK_CAPACITY = 2
FALLBACK_PRICE = 600000

# Aliases tried, in this order, when a free-text room type name matches no default name;
# each maps to the default room type id whose price it takes.
ROOM_NAME_ALIASES = [
    ("standard", 1),
    ("superior", 2),
    ("deluxe", 3),
    ("premier", 4),
    ("executive", 5),
    ("junior suite", 6),
    ("suite", 7),
    ("family", 8),
    ("connecting", 9),
    ("vip", 10),
]

# Canonical room type labels in matching order (more specific names before the names they contain).
CANONICAL_ROOM_TYPES = [
    "connecting room",
    "junior suite",
    "vip room",
    "standard",
    "superior",
    "deluxe",
    "premier",
    "executive",
    "family",
    "suite",
]

# Names of payment methods used when their table is empty, by id from 1.
DEFAULT_PAYMENT_METHODS = [
    "Tiền mặt", "Chuyển khoản", "QR Banking", "Thẻ tín dụng", "Thẻ ghi nợ", "Ví điện tử", "VNPay", "Momo", "ZaloPay", "Khác",
]

# Names of booking sources, by id from 1; they have no table.
BOOKING_SOURCES = [
    "Lễ tân / Trực tiếp", "Website", "Booking.com", "Agoda", "Traveloka", "Expedia", "Công ty / Corporate",
    "Đại lý du lịch", "Facebook / Social", "Điện thoại",
]

# Default service list: id, name, list price in dong.
DEFAULT_SERVICES = [
    (1, "Nước suối Lavie 500ml", 15000),
    (2, "Nước suối Aquafina 500ml", 15000),
    (3, "Coca-Cola lon", 25000),
    (4, "Pepsi lon", 25000),
    (5, "Bia Heineken lon", 45000),
    (6, "Bia Tiger lon", 40000),
    (7, "Mì ly", 30000),
    (8, "Snack khoai tây", 35000),
    (9, "Chocolate thanh", 30000),
    (10, "Cà phê phin", 35000),
    (11, "Cà phê sữa đá", 40000),
    (12, "Nước cam ép", 60000),
    (13, "Ăn sáng buffet", 180000),
    (14, "Bữa trưa set menu", 250000),
    (15, "Bữa tối set menu", 300000),
    (16, "Giặt áo sơ mi", 35000),
    (17, "Giặt quần dài", 45000),
    (18, "Giặt váy", 50000),
    (19, "Giặt áo khoác", 70000),
    (20, "Ủi áo sơ mi", 25000),
    (21, "Ủi quần dài", 30000),
    (22, "Spa thư giãn 60 phút", 550000),
    (23, "Massage chân 30 phút", 250000),
    (24, "Massage body 60 phút", 650000),
    (25, "Xông hơi khô", 180000),
    (26, "Đưa đón sân bay một chiều", 250000),
    (27, "Đưa đón sân bay hai chiều", 450000),
    (28, "Thuê xe máy một ngày", 180000),
    (29, "Thuê ô tô 4 chỗ một ngày", 900000),
    (30, "Tour city nửa ngày", 450000),
    (31, "Tour Hội An một ngày", 850000),
    (32, "Tour Bà Nà Hills một ngày", 1200000),
    (33, "Tour Cù Lao Chàm một ngày", 950000),
    (34, "Thuê phòng họp nửa ngày", 1500000),
    (35, "Thuê phòng họp một ngày", 2500000),
    (36, "Trà nước phòng họp", 300000),
    (37, "Giường phụ một đêm", 350000),
    (38, "Phụ thu trẻ em", 200000),
    (39, "Phụ thu nhận phòng sớm", 300000),
    (40, "Phụ thu trả phòng trễ", 400000),
    (41, "In tài liệu A4", 5000),
    (42, "Photocopy A4", 3000),
    (43, "Dịch vụ gửi hành lý", 50000),
    (44, "Trang trí phòng sinh nhật", 650000),
    (45, "Hoa tươi trong phòng", 400000),
    (46, "Nước dừa tươi", 45000),
    (47, "Sinh tố xoài", 65000),
    (48, "Sinh tố bơ", 70000),
    (49, "Mì xào hải sản", 120000),
    (50, "Cơm chiên hải sản", 130000),
    (51, "Bánh mì ốp la", 60000),
    (52, "Bánh ngọt", 45000),
    (53, "Trà đào cam sả", 55000),
    (54, "Trà gừng mật ong", 50000),
    (55, "Rượu vang mini", 250000),
    (56, "Bộ dao cạo râu", 35000),
    (57, "Bàn chải đánh răng", 25000),
    (58, "Sạc điện thoại cho thuê", 30000),
    (59, "Nôi em bé", 120000),
    (60, "Xe lăn hỗ trợ", 100000),
]

# Nationality given to a new guest whose form leaves it blank.
DEFAULT_NATIONALITY = "Việt Nam"

# Suggested amount to collect when an invoice's balance cannot be read.
DEFAULT_SUGGESTED_PAYMENT = 100000


def _money(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(18,2)")


def default_price(room_type_id: Column) -> Column:
    """Default list price of a room type id 1-10, else null (a constant map, no join)."""
    pairs = []
    for rid, _name, _guests, price in DEFAULT_ROOM_TYPES:
        pairs += [F.lit(rid).cast("bigint"), _money(price)]
    return F.try_element_at(F.create_map(*pairs), room_type_id.cast("bigint"))


def default_capacity(room_type_id: Column) -> Column:
    """Default capacity of a room type id 1-10, else null."""
    pairs = []
    for rid, _name, guests, _price in DEFAULT_ROOM_TYPES:
        pairs += [F.lit(rid).cast("bigint"), F.lit(guests)]
    return F.try_element_at(F.create_map(*pairs), room_type_id.cast("bigint"))


def booking_source_name(source_id: Column) -> Column:
    """Name of a booking source id 1-10, else null."""
    pairs = [F.lit(v) for sid, name in enumerate(BOOKING_SOURCES, 1) for v in (sid, name)]
    return F.try_element_at(F.create_map(*pairs), source_id.cast("int"))


def default_payment_methods(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(DEFAULT_PAYMENT_METHODS, 1)), "method_id long, method_name string")


def default_room_types(spark: SparkSession) -> DataFrame:
    rows = [(rid, name, guests, Decimal(price)) for rid, name, guests, price in DEFAULT_ROOM_TYPES]
    return spark.createDataFrame(rows, SCHEMAS["room_types"])


def default_services(spark: SparkSession) -> DataFrame:
    rows = [(sid, name, Decimal(price)) for sid, name, price in DEFAULT_SERVICES]
    return spark.createDataFrame(rows, SCHEMAS["services"])


def fallback_price() -> Column:
    return _money(FALLBACK_PRICE)
