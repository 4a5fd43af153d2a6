"""Schemas of the impression table, the raw landing records and the ledger.

The stored table has 46 typed columns keyed by (orderid, lineitemid, keypart).
Landing files carry the same fields as CamelCase text plus three fields that
loads drop. Everything else in the package takes its column lists from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fact columns of the stored impression table, in table order, with their
# declared types. Strings carry a length limit (VARCHAR(n) in the table DDL).
FACT_COLUMNS: list[tuple[str, str]] = [
    ("time", "timestamp_ntz"),
    ("advertiserid", "int"),
    ("orderid", "bigint"),
    ("lineitemid", "bigint"),
    ("creativeid", "bigint"),
    ("creativeversion", "int"),
    ("creativesize", "string"),
    ("adunitid", "bigint"),
    ("countryid", "int"),
    ("regionid", "int"),
    ("metroid", "int"),
    ("cityid", "int"),
    ("browserid", "int"),
    ("osid", "int"),
    ("osversion", "string"),
    ("timeusec2", "bigint"),
    ("keypart", "string"),
    ("product", "string"),
    ("requestedadunitsizes", "string"),
    ("bandwidthgroupid", "int"),
    ("mobiledevice", "boolean"),
    ("iscompanion", "boolean"),
    ("devicecategory", "string"),
    ("activevieweligibleimpression", "boolean"),
    ("mobilecarrier", "string"),
    ("estimatedbackfillrevenue", "double"),
    ("gfpcontentid", "bigint"),
    ("postalcodeid", "int"),
    ("bandwidthid", "int"),
    ("mobilecapability", "boolean"),
    ("videoposition", "string"),
    ("podposition", "int"),
    ("videofallbackposition", "string"),
    ("isinterstitial", "boolean"),
    ("eventtimeusec2", "bigint"),
    ("eventkeypart", "string"),
    ("yieldgroupcompanyid", "bigint"),
    ("requestlanguage", "string"),
    ("dealid", "string"),
    ("sellerreserveprice", "double"),
    ("dealtype", "string"),
    ("adxaccountid", "bigint"),
    ("buyer", "string"),
    ("advertiser", "string"),
    ("anonymous", "boolean"),
    ("impressionid", "string"),
]

FACT_NAMES: list[str] = [name for name, _ in FACT_COLUMNS]
FACT_TYPES: dict[str, str] = dict(FACT_COLUMNS)

# Primary key of the stored table.
KEY: list[str] = ["orderid", "lineitemid", "keypart"]

# The six flag fields, stored as booleans.
FLAG_COLUMNS: list[str] = [n for n, t in FACT_COLUMNS if t == "boolean"]

# Field names as landing files spell them in their header, in the order of the
# table definition, followed by the three fields that loads drop.
RAW_FIELD_NAMES: list[str] = [
    "Time", "AdvertiserId", "OrderId", "LineItemId", "CreativeId", "CreativeVersion",
    "CreativeSize", "AdUnitId", "CountryId", "RegionId", "MetroId", "CityId",
    "BrowserId", "OSId", "OSVersion", "TimeUsec2", "KeyPart", "Product",
    "RequestedAdUnitSizes", "BandwidthGroupId", "MobileDevice", "IsCompanion",
    "DeviceCategory", "ActiveViewEligibleImpression", "MobileCarrier",
    "EstimatedBackfillRevenue", "GfpContentId", "PostalCodeId", "BandwidthId",
    "MobileCapability", "VideoPosition", "PodPosition", "VideoFallbackPosition",
    "IsInterstitial", "EventTimeUsec2", "EventKeyPart", "YieldGroupCompanyId",
    "RequestLanguage", "DealId", "SellerReservePrice", "DealType", "AdxAccountId",
    "Buyer", "Advertiser", "Anonymous", "ImpressionId",
    "Domain", "AudienceSegmentIds", "PublisherProvidedId",
]

# Lower-case names of the raw text fields: the 46 fact columns then the three
# dropped ones.
DROPPED_COLUMNS: list[str] = ["domain", "audiencesegmentids", "publisherprovidedid"]
RAW_COLUMNS: list[str] = FACT_NAMES + DROPPED_COLUMNS

# Longest text each string column may hold, in characters (VARCHAR(n)).
STRING_LIMITS: dict[str, int] = {
    "creativesize": 10,
    "osversion": 256,
    "keypart": 255,
    "product": 255,
    "requestedadunitsizes": 255,
    "devicecategory": 20,
    "mobilecarrier": 255,
    "videoposition": 20,
    "videofallbackposition": 20,
    "eventkeypart": 255,
    "requestlanguage": 10,
    "dealid": 255,
    "dealtype": 20,
    "buyer": 255,
    "advertiser": 255,
    "impressionid": 255,
}

# Base-name endings that a load reads, and the reader each one selects. The
# test is case-sensitive: `.CSV` and `.json.gz` are not loadable.
LOADABLE_SUFFIXES: list[tuple[str, str]] = [
    (".csv.gz", "csv_gzip"),
    (".csv", "csv"),
    (".json", "json"),
]

# Texts that mean "missing" when they are the whole field of a CSV file (the
# default missing-value markers of the pandas CSV reader).
CSV_NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def _spark_type(name: str) -> T.DataType:
    return {
        "timestamp_ntz": T.TimestampNTZType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "double": T.DoubleType(),
        "boolean": T.BooleanType(),
        "string": T.StringType(),
    }[name]


FACT_SCHEMA = T.StructType([T.StructField(n, _spark_type(t), True) for n, t in FACT_COLUMNS])

RAW_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS])

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("filename", T.StringType(), False),
    T.StructField("processed_at", T.TimestampNTZType(), True),
])

# Column list of the stored table as a DDL string, used to create it
# elsewhere (a database, a catalog table).
FACT_DDL = ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS)
