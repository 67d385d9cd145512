"""Binary change envelopes on the change topic (proto3).

Message ``Change``: 1 logfilename string, 2 logfileoffset uint64,
3 executeTime uint64, 4 schemaName, 5 tableName, 6 eventType (strings),
7 columns map<string,string>, 8 rowIndex uint64.

Encoding and decoding run in Arrow-batched pandas UDFs with the protobuf
runtime (no Spark protobuf connector is needed); Spark partitions the work.
Null text fields are left unset and null map values are sent as empty
strings, as proto3 has no nulls.  A message that does not decode gives a
row of nulls and is flagged so callers can quarantine its bytes.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from martflow.operators.changes import POSITION

CHANGE_COLUMNS = ("logfilename", "logfileoffset", "rowIndex", "executeTime", "schemaName",
                  "tableName", "eventType", "columns")

_DECODED = ("ok boolean, logfilename string, logfileoffset bigint, rowIndex int, "
            "executeTime bigint, schemaName string, tableName string, eventType string, "
            "keys array<string>, vals array<string>")

def change_message_class():
    """The protobuf class of the change envelope, built from a descriptor.

    Built per call (once per Arrow batch on executors), so nothing but this
    module's code travels to the workers.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    fdp = descriptor_pb2.FileDescriptorProto(name="change_envelope.proto",
                                             package="martflow", syntax="proto3")
    msg = fdp.message_type.add(name="Change")
    T = descriptor_pb2.FieldDescriptorProto
    entry = msg.nested_type.add(name="ColumnsEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=T.TYPE_STRING, label=T.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=T.TYPE_STRING, label=T.LABEL_OPTIONAL)
    for name, number, typ in (("logfilename", 1, T.TYPE_STRING), ("logfileoffset", 2, T.TYPE_UINT64),
                              ("executeTime", 3, T.TYPE_UINT64), ("schemaName", 4, T.TYPE_STRING),
                              ("tableName", 5, T.TYPE_STRING), ("eventType", 6, T.TYPE_STRING),
                              ("rowIndex", 8, T.TYPE_UINT64)):
        msg.field.add(name=name, number=number, type=typ, label=T.LABEL_OPTIONAL)
    msg.field.add(name="columns", number=7, type=T.TYPE_MESSAGE, label=T.LABEL_REPEATED,
                  type_name=".martflow.Change.ColumnsEntry")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("martflow.Change"))


def _encode_batch(logfilename: pd.Series, logfileoffset: pd.Series, executeTime: pd.Series,
            schemaName: pd.Series, tableName: pd.Series, eventType: pd.Series,
            rowIndex: pd.Series, keys: pd.Series, vals: pd.Series) -> pd.Series:
    cls = change_message_class()
    out = []
    for i in range(len(logfilename)):
        m = cls()
        for name, series in (("logfilename", logfilename), ("schemaName", schemaName),
                             ("tableName", tableName), ("eventType", eventType)):
            v = series.iat[i]
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                setattr(m, name, v)
        for name, series in (("logfileoffset", logfileoffset), ("executeTime", executeTime),
                             ("rowIndex", rowIndex)):
            v = series.iat[i]
            if v is not None and not pd.isna(v):
                setattr(m, name, int(v))
        ks, vs = keys.iat[i], vals.iat[i]
        if ks is not None:
            for k, v in zip(ks, vs):
                m.columns[k] = "" if v is None else v
        out.append(m.SerializeToString())
    return pd.Series(out, dtype=object)


def _decode_batch(value: pd.Series) -> pd.DataFrame:
    from google.protobuf.message import DecodeError
    cls = change_message_class()
    rows = []
    for b in value:
        m = cls()
        try:
            if b is None:
                raise DecodeError("empty")
            m.ParseFromString(bytes(b))
        except Exception:
            rows.append((False, None, None, None, None, None, None, None, None, None))
            continue
        keys = list(m.columns.keys())
        rows.append((True, m.logfilename, m.logfileoffset, m.rowIndex, m.executeTime,
                     m.schemaName, m.tableName, m.eventType, keys, [m.columns[k] for k in keys]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _DECODED.split(", ")])


_UDFS: dict = {}


def _udf(name: str):
    """Pandas UDFs are made on first use, when a session exists."""
    if name not in _UDFS:
        if name == "encode":
            _UDFS[name] = pandas_udf(_encode_batch, "binary")
        else:
            _UDFS[name] = pandas_udf(_decode_batch, _DECODED)
    return _UDFS[name]


def encode_changes(changes: DataFrame) -> DataFrame:
    """One envelope per change: column ``value``, plus the log position."""
    value = _udf("encode")(F.col("logfilename"), F.col("logfileoffset"), F.col("executeTime"),
                    F.col("schemaName"), F.col("tableName"), F.col("eventType"),
                    F.col("rowIndex"), F.map_keys("columns"), F.map_values("columns"))
    return changes.select(*POSITION, value.alias("value"))


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode ``value``; adds the change columns and ``decoded`` (false for
    corrupt messages, whose other columns are null)."""
    d = messages.withColumn("_d", _udf("decode")(F.col("value")))
    ok = F.col("_d.ok")
    cols = [F.col(f"_d.{c}").alias(c) for c in CHANGE_COLUMNS if c != "columns"]
    columns = F.when(ok, F.map_from_arrays(F.col("_d.keys"), F.col("_d.vals")))
    return d.select("value", *cols, columns.alias("columns"), ok.alias("decoded"))


def write_change_topic(envelopes: DataFrame, path: str) -> None:
    """Write envelopes as a new topic folder (fails if ``path`` exists).

    Files hold ranges of log positions, in order, so the topic read file by
    file is in capture order and no log file has to fit in one task."""
    (envelopes.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION)
     .select("value").write.parquet(path))


# Executors may not have this package installed: ship the UDF code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
