import pytest

# Made-up rows: nulls, empty and very long texts, repeated rows, a clashing column name.
LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen " * 3000


@pytest.fixture()
def odd_rows(spark):
    texts = [None, "", "   ", "!!!", "the same text twice over", "the same text twice over", LONG, "Ünïcode ΣΑΣ 12"]
    rows = [(i if i != 2 else None, t, None if i % 3 else "en", None if i == 4 else "s", "x", 5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, lang string, source string, score string, n_chars int")
