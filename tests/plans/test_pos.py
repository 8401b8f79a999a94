import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support.building import write_lines
from tests.support.comparing import assert_rows
from tierline.plans.pos import queries, sql, summary, transactions
from tierline.sources.delimited import read_csv


@pytest.fixture
def till(spark, tmp_path):
    path = write_lines(
        tmp_path / "till.csv",
        ",".join(transactions.TRANSACTION_SCHEMA),
        "1,7,,2025-10-01,501,Pen,2,30.05,60.10,,",
        "1,7,,2025-10-01,501,Pen,2,30.05,60.10,,TEN",
        "2,7,Quay,2025-13-01,502,Ink,,1.00,,,",
        "3,8,Mall,2025-10-01,,Pen,1,0.10,0.10,,",
    )
    return read_csv(spark, path, transactions.TRANSACTION_SCHEMA)


def read_json_lines(directory):
    texts = (path.read_text() for path in Path(directory).glob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_export_writes_single_summary_file_and_separate_high_value_records(
    till, tmp_path
):
    export_dir = str(tmp_path / "export")
    summary.export(till, export_dir)
    assert [json.loads(Path(export_dir, summary.SUMMARY_FILE_NAME).read_text())] == [
        {
            "store_sales": {"7": 120.2, "8": 0.1},
            "average_quantity_per_product": {"501": 2.0, "502": None},
            "product_sales": {"Pen": 120.2},
            "daily_total_sales": {"2025-10-01": 120.3},
            "total_by_store": {"7": 120.2, "8": 0.1},
            "total_by_product": {"501": 120.2, "502": 0},
        }
    ]
    record = {"transaction_id": 1, "total": 60.1, "store_id": 7, "store_name": None}
    assert read_json_lines(f"{export_dir}/{summary.HIGH_VALUE_SECTION}") == [record] * 2
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        summary.export(till, export_dir)


def test_high_cardinality_export_writes_single_complete_summary_file(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1_000_000)
    num_products = 70_001
    sales_df = spark.range(num_products).selectExpr(
        *(
            "id AS transaction_id",
            "id % 41 AS store_id",
            "'' AS store_name",
            "id AS product_id",
        ),
        *(
            "'2025-10-01' AS sale_date",
            "'\"\\n' || id AS product_name",
            "2 AS quantity",
            "1 total",
        ),
    )
    summary.export(sales_df, str(tmp_path))
    maps = json.loads((tmp_path / summary.SUMMARY_FILE_NAME).read_text())
    assert list(map(len, maps.values())) == [
        41,
        num_products,
        num_products,
        1,
        41,
        num_products,
    ]
    assert (
        sum(maps["store_sales"].values()) == num_products
        and maps["product_sales"]['"\n7'] == 1
    )
    counts = (
        summary.read_export(spark, str(tmp_path)).groupBy("section").count().collect()
    )
    assert dict(counts) == {summary.HIGH_VALUE_SECTION: 1} | {
        key: len(maps[key]) for key in maps
    }


def test_cleaning_logs_row_counts_before_and_after_deduplication(lake, till):
    cleaned_df = transactions.clean_and_store(lake, till)
    assert_rows(cleaned_df.select("transaction_id", "promo_code"), [(1, "TEN")])
    assert lake.journal(transactions.DEDUP_JOURNAL).last() == {
        "rows_before": 2,
        "rows_after": 1,
    }


def test_append_records_matches_columns_by_name(till):
    combined_df = transactions.append_records(
        till,
        {"quantity": 5, "transaction_id": 1},
        {"quantity": [6, 7], "store_id": [None, 9]},
    )
    assert combined_df.dtypes == till.dtypes
    appended_df = combined_df.exceptAll(till).select(
        "transaction_id", "store_id", "quantity"
    )
    assert_rows(appended_df, [(1, None, 5), (None, None, 6), (None, 9, 7)])
    with pytest.raises(TypeError):
        transactions.append_records(till, [1, 2])
