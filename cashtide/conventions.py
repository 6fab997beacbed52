"""Constants shared by the ledger's files, tables and reports."""

# Movement directions.
INFLOW = "ingreso"
OUTFLOW = "egreso"
DIRECTIONS = (INFLOW, OUTFLOW)

# Supported currencies, their symbols, and the currency that triggers an alert on a negative daily net flow.
CURRENCIES = ("PEN", "USD")
CURRENCY_SYMBOLS = {"PEN": "S/", "USD": "$"}
ALERT_CURRENCY = "PEN"

# Status labels for the alert reports.
DATABASE_ALERT = "⚠ ALERTA: Flujo negativo"
REPORT_ALERT = "⚠ FLUJO NEGATIVO"
NO_ALERTS = "Sin alertas en el período"
NO_ALERT_STATUS = "OK"

# Mappings from CSV header to column name, in file order.
MOVEMENT_HEADERS = {
    "id_movimiento": "movement_id",
    "fecha": "value_date",
    "producto_id": "product_id",
    "tipo_operacion": "direction",
    "monto": "amount",
    "moneda": "currency",
    "contraparte": "counterparty",
    "descripcion": "description",
}
PRODUCT_HEADERS = {"producto_id": "product_id", "nombre_producto": "product_name"}

# CSV field values treated as null when a file is read by header name.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Table constraints: required columns, allowed values and maximum string lengths in code points.
REQUIRED_COLUMNS = ("value_date", "amount", "product_name")
ALLOWED_VALUES = {"direction": DIRECTIONS, "currency": CURRENCIES}
TEXT_LIMITS = {
    "direction": 10,
    "currency": 3,
    "counterparty": 50,
    "description": 100,
    "product_name": 50,
}
