"""Declared schemas of the input tables.

The raw transaction export keeps its start time as text; ``load_transactions``
turns it into a UTC timestamp.
"""

from pyspark.sql import types as T

# The 16 columns of a transaction record, in export order.
TRANSACTION_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId",
    "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory",
    "ChannelId", "Amount", "Value", "TransactionStartTime", "PricingStrategy",
    "FraudResult",
]

_TYPES = {
    "CountryCode": T.IntegerType(),
    "Amount": T.DoubleType(),
    "Value": T.DoubleType(),
    "PricingStrategy": T.IntegerType(),
    "FraudResult": T.IntegerType(),
}

RAW_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in TRANSACTION_COLUMNS])

TYPED_TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampType() if f.name == "TransactionStartTime" else f.dataType, True)
     for f in RAW_TRANSACTION_SCHEMA.fields])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
])

BATCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("caller", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
])

# Identifier and time columns that never enter a feature set.
ID_COLUMNS = ["TransactionId", "BatchId", "CustomerId", "SubscriptionId", "TransactionStartTime"]
