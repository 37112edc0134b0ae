"""Raw readers: declared all-text schema for Parquet and CSV, quotes and empty fields."""

from __future__ import annotations

import os
import tempfile

from cohortlake.sources.raw import RAW_COLUMNS, read_raw


def test_csv_reader_keeps_text_and_doubled_quotes(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # Made-up click rows: a doubled quote inside a field and an empty user id.
    with open(os.path.join(folder, "raw_marketing_clicks.csv"), "w") as f:
        f.write("click_id,user_id,utm_source,utm_campaign,clicked_at\n")
        f.write('c1,u1," Google ","promo ""q3""",2024-01-01 00:00:00\n')
        f.write("c2,,email,new_user,2024-01-02T00:00:00\n")
    df = read_raw(spark, folder, "raw_marketing_clicks", fmt="csv")
    assert df.columns == list(RAW_COLUMNS["raw_marketing_clicks"])
    assert dict(df.dtypes) == {c: "string" for c in df.columns}
    rows = {r.click_id: r for r in df.collect()}
    assert rows["c1"].utm_campaign == 'promo "q3"'
    assert rows["c1"].utm_source == " Google "
    assert rows["c2"].user_id is None


def test_csv_line_breaks_in_fields_are_optional(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # A made-up flag row with a line break inside a quoted field.
    with open(os.path.join(folder, "raw_feature_flags.csv"), "w") as f:
        f.write('user_id,flag_name,exposed_at\nu1,"dark\nmode",2024-01-01 00:00:00\n')
    rows = read_raw(spark, folder, "raw_feature_flags", fmt="csv", multiline=True).collect()
    assert [r.flag_name for r in rows] == ["dark\nmode"]


def test_parquet_reader_selects_declared_columns(spark, small_dir):
    df = read_raw(spark, small_dir, "raw_users")
    assert df.columns == list(RAW_COLUMNS["raw_users"])
    assert set(dict(df.dtypes).values()) == {"string"}
