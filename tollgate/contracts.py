"""Table contracts of the automotive sales and after-sales raw layer.

Each :class:`TableSpec` is data: the REST endpoint it is fetched from, its declared
columns (type, required flag, description), how it is written (a replaced master
snapshot or a daily append partitioned by business date), its business key and its
configured check suite. One generic code path loads and checks all six tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

from tollgate.functions import checks as C

STRING = T.StringType()
BIGINT = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
BOOLEAN = T.BooleanType()


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    required: bool
    comment: str

    def field(self) -> T.StructField:
        # Spark does not enforce nullable=False on file tables, so every stored field is
        # nullable and the required flag is enforced by the conform step instead.
        return T.StructField(self.name, self.dtype, True, {"comment": self.comment})


@dataclass(frozen=True)
class TableSpec:
    name: str
    endpoint: str
    columns: tuple[ColumnSpec, ...]
    write_mode: str  # "TRUNCATE" for master snapshots, "APPEND" for daily transactions
    key: str
    date_column: str | None
    min_rows: int
    static_checks: tuple[C.Check, ...]

    @property
    def is_master(self) -> bool:
        return self.date_column is None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def record_columns(self) -> tuple[ColumnSpec, ...]:
        """Declared columns a landed record may carry (the load stamps ``ingested_at``)."""
        return tuple(c for c in self.columns if c.name != "ingested_at")

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def schema(self) -> T.StructType:
        return T.StructType([c.field() for c in self.columns])

    def checks(self, logical_date: dt.date | str | None = None) -> list[C.Check]:
        """The configured suite in run order; transaction tables add the day check."""
        out = list(self.static_checks)
        if self.date_column is not None:
            if logical_date is None:
                raise ValueError(f"{self.name} checks need a logical date")
            out.append(C.day_present("today_data_exists", self.date_column, logical_date))
        return out

    def row_checks(self) -> list[C.Check]:
        """Row-level checks of the suite (no row-count or day flags)."""
        return [c for c in self.static_checks if c.is_row_level]


def _cols(*specs: tuple) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(*s) for s in specs)


INGESTED_AT = ("ingested_at", TIMESTAMP, False, "Instant (UTC) at which the load job stamped this row.")

# Accepted values of the enumerated columns, as configured in the quality suites.
ORDER_STATUSES = ("Open", "In Progress", "Completed", "Cancelled")
SERVICE_TYPES = ("Periodic", "Repair", "Body & Paint", "PDI", "Recall")
ITEM_TYPES = ("Part", "Labor", "Fluid", "Consumable")
SALE_TYPES = ("Cash", "Credit", "Leasing")
CLAIM_STATUSES = ("Submitted", "Approved", "Rejected", "Paid")
CLAIM_TYPES = ("Parts", "Labor", "Both")
# Accepted values of enumerated columns that are documented but not checked by a suite.
FUEL_TYPES = ("Gasoline", "Diesel", "Electric", "Hybrid")
TRANSMISSIONS = ("Manual", "Automatic", "CVT")
TECHNICIAN_LEVELS = ("Junior", "Senior", "Master")
PART_UNITS = ("pcs", "liter", "set", "meter", "can")
PART_CATEGORIES = ("AC System", "Brakes", "Cooling", "Electrical", "Engine", "Suspension", "Tires", "Transmission")

# Part number carried by labour lines; it has no catalogue entry.
LABOUR_PART_NUMBER = "LBR-001"

VEHICLES = TableSpec(
    name="vehicles",
    endpoint="/vehicles",
    columns=_cols(
        ("vehicle_id", STRING, True, "Business key of the vehicle record."),
        ("vin", STRING, False, "Vehicle identification number, 17 characters, meant to be unique."),
        ("plate_number", STRING, False, "Registration plate: region letters, four digits, three letters."),
        ("brand", STRING, True, "Manufacturer brand."),
        ("model", STRING, True, "Model name within the brand."),
        ("variant", STRING, False, "Trim or variant of the model."),
        ("year", BIGINT, True, "Model year."),
        ("color", STRING, False, "Body colour."),
        ("engine_cc", BIGINT, False, "Engine displacement in cc; 0 for electric vehicles."),
        ("fuel_type", STRING, False, "Gasoline, Diesel, Electric or Hybrid."),
        ("transmission", STRING, False, "Manual, Automatic or CVT."),
        ("purchase_date", DATE, False, "Date the vehicle was bought; starts the warranty term."),
        ("owner_city", STRING, False, "City of the current owner."),
        ("dealer_id", STRING, False, "Selling dealer; there is no dealer master table."),
        INGESTED_AT,
    ),
    write_mode="TRUNCATE",
    key="vehicle_id",
    date_column=None,
    min_rows=100,
    static_checks=(
        C.not_null("no_null_vehicle_id", "vehicle_id"),
        C.not_null("no_null_brand", "brand"),
        C.not_null("no_null_model", "model"),
        C.not_null("no_null_plate", "plate_number"),
        C.not_null("no_null_year", "year"),
        C.in_range("valid_year_range", "year", 2018, 2024),
        C.min_rows("minimum_row_count", 100),
    ),
)

SPARE_PARTS = TableSpec(
    name="spare_parts",
    endpoint="/spare-parts",
    columns=_cols(
        ("part_number", STRING, True, "Business key of the catalogue part."),
        ("part_name", STRING, True, "Descriptive part name."),
        ("category", STRING, True, "Part category, such as Brakes or Engine."),
        ("unit_price", DOUBLE, True, "List price per unit in rupiah."),
        ("unit", STRING, False, "Unit of sale: pcs, liter, set, meter or can."),
        INGESTED_AT,
    ),
    write_mode="TRUNCATE",
    key="part_number",
    date_column=None,
    min_rows=10,
    static_checks=(
        C.not_null("no_null_part_number", "part_number"),
        C.not_null("no_null_part_name", "part_name"),
        C.not_null("no_null_category", "category"),
        C.non_negative("no_negative_price", "unit_price"),
        C.min_rows("minimum_row_count", 10),
    ),
)

SERVICE_ORDERS = TableSpec(
    name="service_orders",
    endpoint="/service-orders",
    columns=_cols(
        ("order_id", STRING, True, "Business key of the workshop order."),
        ("order_date", DATE, True, "Business date the order was opened."),
        ("dealer_id", STRING, True, "Workshop dealer; there is no dealer master table."),
        ("dealer_city", STRING, False, "City of the dealer, copied onto the order."),
        ("dealer_region", STRING, False, "Region of the dealer, copied onto the order."),
        ("vehicle_id", STRING, True, "Serviced vehicle; refers to vehicles."),
        ("brand", STRING, False, "Vehicle brand copied from vehicles."),
        ("model", STRING, False, "Vehicle model copied from vehicles."),
        ("model_year", BIGINT, False, "Vehicle model year copied from vehicles.year."),
        ("service_type", STRING, True, "Periodic, Repair, Body & Paint, PDI or Recall."),
        ("component", STRING, False, "Vehicle component worked on."),
        ("status", STRING, False, "Open, In Progress, Completed or Cancelled."),
        ("mileage_in", BIGINT, False, "Odometer reading at check-in, km."),
        ("estimated_hours", DOUBLE, False, "Planned labour hours."),
        ("actual_hours", DOUBLE, False, "Labour hours booked; empty on open or cancelled orders."),
        ("total_parts_cost", DOUBLE, False, "Parts cost in rupiah."),
        ("total_labor_cost", DOUBLE, False, "Labour cost in rupiah."),
        ("total_cost", DOUBLE, False, "Order total in rupiah: parts plus labour."),
        ("is_warranty", BOOLEAN, False, "Whether the work is claimed under warranty."),
        ("technician_id", STRING, False, "Assigned technician; there is no technician master table."),
        ("technician_level", STRING, False, "Junior, Senior or Master."),
        INGESTED_AT,
    ),
    write_mode="APPEND",
    key="order_id",
    date_column="order_date",
    min_rows=10,
    static_checks=(
        C.not_null("no_null_order_id", "order_id"),
        C.not_null("no_null_order_date", "order_date"),
        C.not_null("no_null_dealer_id", "dealer_id"),
        C.not_null("no_null_vehicle_id", "vehicle_id"),
        C.not_null("no_null_service_type", "service_type"),
        C.non_negative("no_negative_total_cost", "total_cost"),
        C.accepted_values("valid_status", "status", ORDER_STATUSES),
        C.accepted_values("valid_service_type", "service_type", SERVICE_TYPES),
        C.min_rows("minimum_row_count", 10),
    ),
)

SERVICE_ORDER_ITEMS = TableSpec(
    name="service_order_items",
    endpoint="/service-order-items",
    columns=_cols(
        ("item_id", STRING, True, "Business key of the order line."),
        ("order_id", STRING, True, "Parent order; refers to service_orders."),
        ("order_date", DATE, True, "Business date of the parent order."),
        ("item_type", STRING, True, "Part, Labor, Fluid or Consumable."),
        ("part_number", STRING, False, "Catalogue part; LBR-001 on labour lines."),
        ("part_name", STRING, True, "Name of the part or labour."),
        ("category", STRING, False, "Part category, or Labor."),
        ("quantity", BIGINT, False, "Units used; 1 on labour lines."),
        ("unit_price", DOUBLE, False, "Price per unit in rupiah."),
        ("total_price", DOUBLE, False, "Line total in rupiah: unit price times quantity."),
        ("is_warranty", BOOLEAN, False, "Whether the line is claimed under warranty."),
        INGESTED_AT,
    ),
    write_mode="APPEND",
    key="item_id",
    date_column="order_date",
    min_rows=10,
    static_checks=(
        C.not_null("no_null_item_id", "item_id"),
        C.not_null("no_null_order_id", "order_id"),
        C.not_null("no_null_item_type", "item_type"),
        C.not_null("no_null_part_name", "part_name"),
        C.non_negative("no_negative_price", "total_price"),
        C.accepted_values("valid_item_type", "item_type", ITEM_TYPES),
        C.min_rows("minimum_row_count", 10),
    ),
)

SALES_ORDERS = TableSpec(
    name="sales_orders",
    endpoint="/sales-orders",
    columns=_cols(
        ("sale_id", STRING, True, "Business key of the vehicle sale."),
        ("sale_date", DATE, True, "Business date of the sale."),
        ("dealer_id", STRING, True, "Selling dealer; there is no dealer master table."),
        ("dealer_city", STRING, False, "City of the dealer, copied onto the sale."),
        ("dealer_region", STRING, False, "Region of the dealer, copied onto the sale."),
        ("vehicle_id", STRING, True, "Sold vehicle; refers to vehicles."),
        ("brand", STRING, False, "Vehicle brand copied from vehicles."),
        ("model", STRING, False, "Vehicle model copied from vehicles."),
        ("model_year", BIGINT, False, "Vehicle model year copied from vehicles.year."),
        ("variant", STRING, False, "Trim or variant sold."),
        ("fuel_type", STRING, False, "Gasoline, Diesel, Electric or Hybrid."),
        ("color", STRING, False, "Body colour."),
        ("sale_type", STRING, True, "Payment type: Cash, Credit or Leasing."),
        ("leasing_company", STRING, False, "Financing company; set on leasing sales."),
        ("otr_price", DOUBLE, False, "On-the-road price in rupiah, taxes and fees included."),
        ("discount", DOUBLE, False, "Discount in rupiah."),
        ("final_price", DOUBLE, False, "Price paid in rupiah: on-the-road price minus discount."),
        ("delivery_date", DATE, False, "Expected delivery date."),
        ("sales_person_id", STRING, False, "Sales person who closed the sale."),
        ("customer_city", STRING, False, "City of the buyer."),
        INGESTED_AT,
    ),
    write_mode="APPEND",
    key="sale_id",
    date_column="sale_date",
    min_rows=5,
    static_checks=(
        C.not_null("no_null_sale_id", "sale_id"),
        C.not_null("no_null_sale_date", "sale_date"),
        C.not_null("no_null_dealer_id", "dealer_id"),
        C.not_null("no_null_vehicle_id", "vehicle_id"),
        C.non_negative("no_negative_final_price", "final_price"),
        C.non_negative("no_negative_discount", "discount"),
        C.accepted_values("valid_sale_type", "sale_type", SALE_TYPES),
        C.min_rows("minimum_row_count", 5),
    ),
)

WARRANTY_CLAIMS = TableSpec(
    name="warranty_claims",
    endpoint="/warranty-claims",
    columns=_cols(
        ("claim_id", STRING, True, "Business key of the warranty claim."),
        ("claim_date", DATE, True, "Business date the claim was filed."),
        ("vehicle_id", STRING, True, "Claimed vehicle; refers to vehicles."),
        ("brand", STRING, False, "Vehicle brand copied from vehicles."),
        ("model", STRING, False, "Vehicle model copied from vehicles."),
        ("model_year", BIGINT, False, "Vehicle model year copied from vehicles.year."),
        ("purchase_date", DATE, False, "Vehicle purchase date, used to judge warranty eligibility."),
        ("dealer_id", STRING, False, "Dealer filing the claim."),
        ("claim_type", STRING, False, "Parts, Labor or Both."),
        ("component", STRING, False, "Failed component."),
        ("defect_description", STRING, False, "Free-text description of the defect."),
        ("claim_status", STRING, False, "Submitted, Approved, Rejected or Paid."),
        ("claim_amount", DOUBLE, False, "Amount claimed in rupiah."),
        ("approved_amount", DOUBLE, False, "Amount granted in rupiah; 0 when rejected."),
        INGESTED_AT,
    ),
    write_mode="APPEND",
    key="claim_id",
    date_column="claim_date",
    min_rows=3,
    static_checks=(
        C.not_null("no_null_claim_id", "claim_id"),
        C.not_null("no_null_claim_date", "claim_date"),
        C.not_null("no_null_vehicle_id", "vehicle_id"),
        C.not_null("no_null_component", "component"),
        C.non_negative("no_negative_amount", "claim_amount"),
        C.accepted_values("valid_claim_status", "claim_status", CLAIM_STATUSES),
        C.accepted_values("valid_claim_type", "claim_type", CLAIM_TYPES),
        C.min_rows("minimum_row_count", 3),
    ),
)

ALL_TABLES: tuple[TableSpec, ...] = (
    VEHICLES,
    SPARE_PARTS,
    SERVICE_ORDERS,
    SERVICE_ORDER_ITEMS,
    SALES_ORDERS,
    WARRANTY_CLAIMS,
)
MASTER_TABLES = tuple(t for t in ALL_TABLES if t.is_master)
TRANSACTION_TABLES = tuple(t for t in ALL_TABLES if not t.is_master)
BY_NAME = {t.name: t for t in ALL_TABLES}
BY_ENDPOINT = {t.endpoint: t for t in ALL_TABLES}


def spec(name_or_endpoint: str) -> TableSpec:
    """Look a table contract up by table name or by endpoint."""
    if name_or_endpoint in BY_NAME:
        return BY_NAME[name_or_endpoint]
    if name_or_endpoint in BY_ENDPOINT:
        return BY_ENDPOINT[name_or_endpoint]
    raise KeyError(f"no table contract for {name_or_endpoint!r}")
