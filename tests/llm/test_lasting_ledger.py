"""A lasting ledger of scanned texts. Credentials are made up for the test."""

from snaptrend.llm import queries
from snaptrend.llm.secret_scan import RULES


def test_a_later_run_scans_only_new_texts(spark, tmp_path):
    ledger, texts = str(tmp_path / "ledger"), ["password=hunter2222", "plain", "plain"]
    for run, new in enumerate(["token: abcdef99", "token: abcdef99", "nothing new"]):
        folder = str(tmp_path / f"tables-{run}")
        texts.append(new)
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        found = {r["doc_id"]: r["n_assign"] for r in queries.document_secrets(spark, folder, ledger).collect()}
        assert found == {i: int("=" in text or ":" in text) for i, text in enumerate(texts)}
        # each text once for each rule, however many runs and documents held it
        assert spark.read.parquet(ledger).count() == len(set(texts)) * len(RULES)
