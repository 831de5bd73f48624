"""Schema definitions for source exports, staging tables and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_EXPORT = "raw_lines"
WORKBOOK_EXPORT = "sheet_lines"
CSV_ARCHIVE = "csv_exports"

CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
FACTS = "fact_transactions"
REJECTS = "bad_records"
STAR_TABLES = (CUSTOMERS, PRODUCTS, FACTS)

# Staging table for each star schema table, holding incoming rows before constraint validation.
STAGED = {
    CUSTOMERS: "staged_customers",
    PRODUCTS: "staged_products",
    FACTS: "staged_transactions",
}

GUEST_CUSTOMER_ID = "GUEST_USER"
TRANSACTION_PREFIX = "TXN_"

# Maps each invoice line column to its header name in the source exports.
HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
LINE_COLUMNS = tuple(HEADERS)
OPTIONAL_COLUMNS = ("description", "customer_id")

# Maximum length, in characters, of each length-limited text column in the warehouse.
MAX_TEXT_LENGTHS = {
    "transaction_id": 50,
    "invoice_no": 20,
    "stock_code": 20,
    "customer_id": 20,
    "country": 100,
}

TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
AMOUNT_TYPE = DecimalType(10, 2)
REVENUE_TYPE = DecimalType(20, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_invoice_line_schema(number: DataType, time: DataType) -> StructType:
    return _build_schema(
        row_idx=LongType(),
        invoice_no=TEXT_TYPE,
        stock_code=TEXT_TYPE,
        description=TEXT_TYPE,
        quantity=number,
        invoice_date=time,
        unit_price=number,
        customer_id=TEXT_TYPE,
        country=TEXT_TYPE,
    )


def _build_transaction_schema(
    quantity: DataType, amount: DataType, **leading_columns: DataType
) -> StructType:
    return _build_schema(
        **leading_columns,
        transaction_id=TEXT_TYPE,
        invoice_no=TEXT_TYPE,
        customer_id=TEXT_TYPE,
        stock_code=TEXT_TYPE,
        quantity=quantity,
        unit_price=amount,
        total_amount=amount,
        transaction_date=TIMESTAMP_TYPE,
    )


SCHEMAS = {
    TEXT_EXPORT: _build_invoice_line_schema(number=TEXT_TYPE, time=TEXT_TYPE),
    WORKBOOK_EXPORT: _build_invoice_line_schema(
        number=DoubleType(), time=TIMESTAMP_TYPE
    ),
    CSV_ARCHIVE: _build_schema(file_name=TEXT_TYPE, content=TEXT_TYPE),
    CUSTOMERS: _build_schema(
        customer_id=TEXT_TYPE, country=TEXT_TYPE, created_at=TIMESTAMP_TYPE
    ),
    PRODUCTS: _build_schema(
        stock_code=TEXT_TYPE, description=TEXT_TYPE, created_at=TIMESTAMP_TYPE
    ),
    FACTS: _build_transaction_schema(quantity=IntegerType(), amount=AMOUNT_TYPE),
    REJECTS: _build_schema(
        row_idx=LongType(), error_text=TEXT_TYPE, row_data=TEXT_TYPE
    ),
    STAGED[CUSTOMERS]: _build_schema(
        staged_row=LongType(), customer_id=TEXT_TYPE, country=TEXT_TYPE
    ),
    STAGED[PRODUCTS]: _build_schema(
        staged_row=LongType(), stock_code=TEXT_TYPE, description=TEXT_TYPE
    ),
    STAGED[FACTS]: _build_transaction_schema(
        staged_row=LongType(), quantity=LongType(), amount=DoubleType()
    ),
}
FACT_COLUMNS = tuple(SCHEMAS[FACTS].names)
FACT_TIME_COLUMN = "transaction_date"

PRIMARY_KEYS = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "stock_code",
    FACTS: "transaction_id",
}
REQUIRED_COLUMNS = {
    CUSTOMERS: ("customer_id", "country"),
    PRODUCTS: ("stock_code",),
    FACTS: (
        "transaction_id",
        "invoice_no",
        "quantity",
        "unit_price",
        "total_amount",
        "transaction_date",
    ),
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its name, the key referenced by the fact table and its attribute column."""

    table: str
    key: str
    attribute: str


CUSTOMER_DIMENSION = Dimension(CUSTOMERS, "customer_id", "country")
PRODUCT_DIMENSION = Dimension(PRODUCTS, "stock_code", "description")
DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)
