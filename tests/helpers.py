"""Builders of small raw-table frames for tests (every row is made up for the test)."""

from tidewater.sources.tables import TABLE_SCHEMAS


def device_rows(spark, rows):
    """rows: dicts with any of the device columns; the rest are filled with defaults."""
    defaults = {"id": 1, "uid": None, "build_number": 1, "dt_current_timestamp": 1_700_000_000_000,
                "manufacturer": "Acme", "model": "M1", "platform": "Android",
                "serial_number": "SN", "user_id": 1, "version": 1,
                "source_file": "device_2024_1_1_0_0_0-s000.json"}
    return _frame(spark, "device", defaults, rows)


def subscription_rows(spark, rows):
    defaults = {"id": 1, "uid": None, "dt_current_timestamp": 1_700_000_000_000,
                "payment_method": "Cash", "payment_term": "Monthly", "plan": "Gold",
                "status": "Active", "subscription_term": "Monthly", "user_id": 1,
                "source_file": "subscription_2024_1_1_0_0_0-s000.json"}
    return _frame(spark, "subscription", defaults, rows)


def _frame(spark, table, defaults, rows):
    schema = TABLE_SCHEMAS[table]
    data = []
    for i, r in enumerate(rows):
        full = dict(defaults)
        full["uid"] = f"{table}-{i}"
        full.update(r)
        data.append(tuple(full[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def sorted_rows(df, *cols):
    return sorted(df.collect(), key=lambda r: tuple("" if r[c] is None else str(r[c])
                                                    for c in (cols or r.__fields__)))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()

