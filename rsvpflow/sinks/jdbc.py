"""Appending changelog batches to a SQL table over JDBC.

Spark's JDBC writer can only append or overwrite whole tables, so a replayed
batch is made idempotent by deleting that batch's rows over a plain JDBC
connection opened on the Spark driver, then appending. The delete and the
append are not one transaction: a reader can briefly see the batch missing.
Credentials are passed in by the caller and never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def split_table(table: str) -> tuple[str | None, str]:
    """Schema, if the name has one, and name of a table."""
    schema, _, name = table.rpartition(".")
    return schema or None, name


def table_exists(meta, table: str) -> bool:
    """Whether the database knows ``table``. Names may be kept as written, in capitals or in small letters."""
    for spelt in dict.fromkeys([table, table.upper(), table.lower()]):
        schema, name = split_table(spelt)
        tables = meta.getTables(None, schema, name, None)
        found = tables.next()
        tables.close()
        if found:
            return True
    return False


def _delete_batch(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_id: int) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        if table_exists(meta, table):
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE batch_id = ?")
            stmt.setLong(1, int(batch_id))
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()


def append_batch_jdbc(df: DataFrame, batch_id: int, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace the rows of ``batch_id`` in ``table`` by ``df`` (which carries that batch_id)."""
    _delete_batch(df, url, table, properties, batch_id)
    df.write.mode("append").jdbc(url, table, properties=properties)
