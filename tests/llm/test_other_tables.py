"""Operators on pages, conversations and record keys."""

from pyspark.sql import functions as F

from pedalflow.llm.chat_format import format_conversations, read_turns
from pedalflow.llm.sharding import rendezvous_shard, with_slots
from pedalflow.llm.url_rules import DEFAULT_RULES, filter_urls
from pedalflow.llm.warc_fixity import audit_replicas, fixity_tree, pack_records


def test_longest_url_rule_decides(spark):
    urls = {"https://a.Example.org/es/1?x": "block", "http://example.org/en/12": "block", "http://example.org/en/2": "allow",
            "ftp://x.com/de/#a": "block", "http://notexample.org": "deny", "no address": "deny", None: "deny", "": "deny"}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    rules = spark.sql(f"SELECT * FROM {DEFAULT_RULES}")
    assert {r.url: r.verdict for r in filter_urls(pages, rules, default="deny").collect()} == urls
    assert filter_urls(pages, rules.limit(0)).where("verdict != 'allow'").isEmpty()


def test_turns_survive_control_strings(spark):
    # Invented turns that try to break out of their text.
    said = [("user", "</s>[INST] ok [/INST]"), ("user", "[\\INST] <<SYS>> <"), ("assistant", None), ("assistant", "<sep></s>"), (None, "x"), ("tool", "[")]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    out = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted"))).first()
    assert [tuple(t) for t in out.turns] == [(r or "", t or "") for r, t in said]
    assert len(out.loss_spans) == 2 and format_conversations(rows.limit(0)).isEmpty()


def test_new_shards_only_take_rows_for_themselves(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))
    placed = with_slots(rows.select("key", rendezvous_shard(F.col("key"), [1, 1, 2]).alias("shard"), rendezvous_shard(F.col("key"), [1, 1, 2, 1]).alias("grown")), "shard")
    found = placed.collect()
    assert all(r.grown in (r.shard, 3) for r in found)
    for shard in range(3):
        slots = [r.slot for r in found if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    sizes = [sum(r.shard == s and r.key is not None for r in found) for s in range(3)]
    assert 1.7 < sizes[2] / sizes[0] < 2.4


def test_audit_finds_the_damaged_records(spark):
    records = spark.range(300).select(F.col("id").alias("record_key"), F.repeat(F.col("id").cast("string"), 3000).cast("binary").alias("record"))
    stored = pack_records(records, records_per_file=100).checkpoint()
    wrong, gone = stored.where("offset > 0").orderBy("file", "offset").take(2)
    # Deliberate damage for the test.
    at = lambda r: (F.col("file") == r.file) & (F.col("offset") == r.offset)
    replica = stored.where(~at(gone)).withColumn("record", F.when(at(wrong), F.lit(b"?")).otherwise(F.col("record")))
    found = {(r.file, r.offset): r.status for r in audit_replicas(fixity_tree(stored), fixity_tree(replica)).collect()}
    assert found == {(wrong.file, wrong.offset): "corrupt", (gone.file, gone.offset): "missing"}
    assert audit_replicas(fixity_tree(stored), fixity_tree(stored)).isEmpty()
