"""Merkle proofs of made-up rows, against a tree built by a plain loop."""

from hashlib import sha256

from pyspark.sql import functions as F

from shoplens.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from the lowest level up."""
    beside, level, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, place in enumerate(own):
            run = place - place % 8
            beside[k].append(("".join(level[run:place]), "".join(level[place + 1:run + 8])))
        level = [digest("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
        own = [place // 8 for place in own]
    return level[0], beside


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 9, "de": 1, "en": 4200, "fr": 64, "Zz": 65, "é": 8}  # "en" needs two stored levels
    groups = {g: [(g, k, digest(f"{g}{k}")) for k in range(n)] for g, n in sizes.items()}
    table = spark.createDataFrame([r for rows in groups.values() for r in rows], "lang string, id long, leaf string").withColumn("root", F.lit("old"))
    found = merkle.merkle_proofs(table.repartition(7), "lang", "id", "leaf")
    got = {(r["lang"], r["id"]): (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in found.collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, _, leaf in groups[g]]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    assert got == {(g, k): (leaf, trees[g][0], root, beside + above[n])
                   for n, g in enumerate(order) for (_, k, leaf), beside in zip(groups[g], trees[g][1])}
    folded = found.select((merkle.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"))
    assert folded.filter("same").count() == len(got)


def test_only_changed_documents_fail(spark):
    texts = ["One.", None, "", "Two.", "Two.", "ä" * 9000]
    rows = [(min(k, 4), t, [None, "en"][k % 2], "web", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    same = merkle.verify_documents(docs.withColumn("now", F.col("text")), "now").collect()
    assert len(same) == 6 and all(r["verified"] for r in same) and len({r["root"] for r in same}) == 1
    changed = merkle.verify_documents(docs.withColumn("now", F.coalesce(F.lower("text"), F.lit(""))), "now").collect()
    assert sorted(r["doc_id"] for r in changed if not r["verified"]) == [0, 1, 3, 4]
    assert {r["root"] for r in changed} == {r["root"] for r in same}
    one = merkle.verify_documents(docs.filter("doc_id = 0").withColumn("now", F.col("text")), "now").first()
    assert one["leaf"] == one["subroot"] == one["root"] == digest("1:03:web-1:04:One.") and one["proof_sha256"] == digest("")
    assert merkle.verify_documents(docs.limit(0).withColumn("now", F.col("text")), "now").count() == 0


def test_unchanged_documents_are_folded_by_their_proofs_too(spark, monkeypatch):
    docs = spark.range(20).selectExpr("id as doc_id", "'Made up.' as text", "'en' as lang", "'web' as source", "8L as n_chars")
    proofs = merkle.merkle_proofs
    spoilt = F.transform("proof", lambda level: F.struct(F.lit("0").alias("left"), level["right"].alias("right")))
    monkeypatch.setattr(merkle, "merkle_proofs", lambda *args: proofs(*args).withColumn("proof", spoilt))
    found = merkle.verify_documents(docs.withColumn("now", F.col("text")), "now").collect()
    assert len(found) == 20 and not any(r["verified"] or r["folded_root"] == r["root"] for r in found)
