"""Delivery paths, columns and logical types of the seven exported tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


class ColumnKind(StrEnum):
    """The logical type of a raw string column."""

    TEXT = "text"
    TIME = "time"
    NUMBER = "number"
    WHOLE = "whole"
    FLAG = "flag"


@dataclass(frozen=True)
class RawTable:
    """The definition of a table in the platform's export."""

    source_name: str
    folder_name: str
    file_name: str
    columns: Mapping[str, ColumnKind]

    @property
    def name(self) -> str:
        """The warehouse table name, derived from the delivered file name."""
        return "_".join(self.file_name.lower().removesuffix(".csv").split(" "))

    @property
    def file_path(self) -> str:
        """The file path relative to the delivery root."""
        return f"{self.folder_name}/{self.file_name}"

    @property
    def schema(self) -> StructType:
        """The raw layer schema, in which every column is a string."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def typed_columns(self) -> dict[str, ColumnKind]:
        """The columns with a timestamp, numeric or boolean logical type."""
        return {
            column: kind
            for column, kind in self.columns.items()
            if kind is not ColumnKind.TEXT
        }

    def kinds_of(self, *columns: str) -> dict[str, ColumnKind]:
        """Return the logical types of the given columns."""
        return {column: self.columns[column] for column in columns}


CHALLENGES = RawTable(
    source_name="challenge",
    folder_name="Challenge",
    file_name="Challenge.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "title": ColumnKind.TEXT,
        "currency": ColumnKind.TEXT,
        "communityobjectid": ColumnKind.TEXT,
        "pricetype": ColumnKind.TEXT,
        "amount": ColumnKind.NUMBER,
        "suggestedamount": ColumnKind.NUMBER,
        "minamount": ColumnKind.NUMBER,
        "createdat": ColumnKind.TIME,
        "updatedat": ColumnKind.TIME,
        "starttime": ColumnKind.TIME,
        "endtime": ColumnKind.TIME,
        "durationindays": ColumnKind.WHOLE,
        "checkpointdurationindays": ColumnKind.WHOLE,
        "stepbystepunlocking": ColumnKind.FLAG,
        "areallcheckpointsnotempty": ColumnKind.FLAG,
        "enablecheckpointsubmissionafterdeadline": ColumnKind.FLAG,
    },
)

ENROLMENTS = RawTable(
    source_name="challenge_participants",
    folder_name="Challenge",
    file_name="Challenge Participants.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "learnerobjectid": ColumnKind.TEXT,
        "programobjectid": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "joineddate": ColumnKind.TIME,
        "createdat": ColumnKind.TIME,
        "updatedat": ColumnKind.TIME,
        "completeddate": ColumnKind.TIME,
        "declaredwinnerdate": ColumnKind.TIME,
        "kickedoutdate": ColumnKind.TIME,
        "completionpoint": ColumnKind.WHOLE,
        "totalpoints": ColumnKind.WHOLE,
        "items": ColumnKind.TEXT,
    },
)

EVENTS = RawTable(
    source_name="community_events",
    folder_name="Event",
    file_name="Events.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "title": ColumnKind.TEXT,
        "description": ColumnKind.TEXT,
        "starttime": ColumnKind.TIME,
        "endtime": ColumnKind.TIME,
        "livelink": ColumnKind.TEXT,
        "recordinglink": ColumnKind.TEXT,
        "isactive": ColumnKind.FLAG,
        "status": ColumnKind.TEXT,
        "type": ColumnKind.TEXT,
        "communities": ColumnKind.TEXT,
        "access": ColumnKind.TEXT,
        "currency": ColumnKind.TEXT,
        "timezoneid": ColumnKind.TEXT,
        "iscapacityset": ColumnKind.FLAG,
        "maxquantityperpurchase": ColumnKind.WHOLE,
        "pricetype": ColumnKind.TEXT,
        "suggestedamount": ColumnKind.NUMBER,
        "minamount": ColumnKind.NUMBER,
        "paymentmethods": ColumnKind.TEXT,
        "countrywiseprice": ColumnKind.TEXT,
        "createdat": ColumnKind.TIME,
    },
)

REGISTRATIONS = RawTable(
    source_name="event_attendees",
    folder_name="Event",
    file_name="Event Attendees.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "eventobjectid": ColumnKind.TEXT,
        "learnerobjectid": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "amount": ColumnKind.WHOLE,
        "quantity": ColumnKind.WHOLE,
        "currency": ColumnKind.TEXT,
        "createdat": ColumnKind.TIME,
        "updatedat": ColumnKind.TIME,
    },
)

FOLDERS = RawTable(
    source_name="folder",
    folder_name="Folder_access",
    file_name="Folder.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "title": ColumnKind.TEXT,
        "currency": ColumnKind.TEXT,
        "communityobjectid": ColumnKind.TEXT,
        "pricetype": ColumnKind.TEXT,
        "amount": ColumnKind.NUMBER,
        "suggestedamount": ColumnKind.NUMBER,
        "minamount": ColumnKind.NUMBER,
        "countrywiseprice": ColumnKind.TEXT,
        "createdat": ColumnKind.TIME,
    },
)

GRANTS = RawTable(
    source_name="folder_access",
    folder_name="Folder_access",
    file_name="Folder Access.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "folderobjectid": ColumnKind.TEXT,
        "learnerobjectid": ColumnKind.TEXT,
        "communityobjectid": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "createdat": ColumnKind.TIME,
        "updatedat": ColumnKind.TIME,
    },
)

TRANSACTIONS = RawTable(
    source_name="raw_transaction",
    folder_name="Raw_transaction",
    file_name="Raw Transaction.csv",
    columns={
        "_id": ColumnKind.TEXT,
        "learnerobjectid": ColumnKind.TEXT,
        "entityobjectid": ColumnKind.TEXT,
        "communityobjectid": ColumnKind.TEXT,
        "purchasetype": ColumnKind.TEXT,
        "transactiontype": ColumnKind.TEXT,
        "status": ColumnKind.TEXT,
        "originalcurrency": ColumnKind.TEXT,
        "currency": ColumnKind.TEXT,
        "originalamount": ColumnKind.NUMBER,
        "amount_paid": ColumnKind.NUMBER,
        "paymentprovider": ColumnKind.TEXT,
        "paymentmethod": ColumnKind.TEXT,
        "paymentbrand": ColumnKind.TEXT,
        "retrycount": ColumnKind.WHOLE,
        "isrenewalpayment": ColumnKind.FLAG,
        "ischargeback": ColumnKind.FLAG,
        "transactioncreatedat": ColumnKind.TIME,
        "createdat": ColumnKind.TIME,
        "updatedat": ColumnKind.TIME,
    },
)

# The source catalogue: every table expected in a complete delivery, keyed by warehouse table name.
RAW_TABLES = {
    table.name: table
    for table in (
        CHALLENGES,
        ENROLMENTS,
        EVENTS,
        REGISTRATIONS,
        FOLDERS,
        GRANTS,
        TRANSACTIONS,
    )
}

# The product table for each purchase type.
PRODUCT_TABLES = {"CHALLENGE": CHALLENGES, "FOLDER": FOLDERS, "EVENT": EVENTS}

# The learner access table for each purchase type, with its foreign key to the product.
ACCESS_TABLES = {
    "CHALLENGE": (ENROLMENTS, "programobjectid"),
    "FOLDER": (GRANTS, "folderobjectid"),
    "EVENT": (REGISTRATIONS, "eventobjectid"),
}

# Element schemas for the platform's JSON array columns.
PAYMENT_METHOD = (
    StructType()
    .add("value", StringType())
    .add("label", StringType())
    .add("icon", StringType())
)
COUNTRY_PRICE = (
    StructType()
    .add("country", StringType())
    .add("currency", StringType())
    .add("localiseBasePrice", BooleanType())
)
CHECKPOINT_ITEM = (
    StructType().add("completionStatus", StringType()).add("index", IntegerType())
)

# The deliveries table: one row per delivered file, including its full content.
DELIVERIES = "export_files"
DELIVERY_SCHEMA = "file_id bigint, export_id bigint, folder_name string, file_name string, delivered_at timestamp, content string"

# Additional saved versions of challenge prices, delivered as a separate table.
CHALLENGE_VERSIONS = "challenge_versions"
_VERSIONED_COLUMNS = (
    "_id",
    "updatedat",
    "currency",
    "pricetype",
    "amount",
    "suggestedamount",
    "minamount",
)

# Manual refunds issued by staff. They share the transactions schema but are not included in that table.
SUPPORT_REFUNDS = "support_refunds"

# Schemas of all source tables, keyed by their name on the platform.
SOURCE_SCHEMAS = {
    DELIVERIES: DELIVERY_SCHEMA,
    CHALLENGE_VERSIONS: StructType(
        [CHALLENGES.schema[name] for name in _VERSIONED_COLUMNS]
    ),
    SUPPORT_REFUNDS: TRANSACTIONS.schema,
    **{table.source_name: table.schema for table in RAW_TABLES.values()},
}
