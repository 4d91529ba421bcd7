"""Text transformations and augmentation policies as DataFrame operators.

A transformation takes rows ``keys..., text`` and returns them with ``new_text``:
the changed text, or NULL where it does not apply (no candidate, or no
synonym for the chosen word; there is no retry).  Every random choice is a
keyed hash of the row keys, a salt and the candidate, so results do not depend
on partitioning and a rerun gives the same copies.

Synonyms and name spans come from joins to the side tables (thesaurus, person names).
A row's tagged tokens are found within the row, from the lexicon's words, of which every
task has a copy; so rows with their texts are not moved for them.
Changes are spliced into the text by character offsets, so spacing is kept.

A policy plans, per row and copy, a sequence of transformation names.
``apply_policy`` runs step after step; each step re-annotates the text the
previous step produced, steps that do not apply are skipped, and a copy is
kept when its final text differs from the original.  What a step leaves to the next is
checkpointed, so the plan stays small and a lost executor does not recompute earlier steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weaklabel.functions.binding import bound
from weaklabel.functions.hashing import h, hash_key, uniform
from weaklabel.functions.text import TAG_TOKEN_RE, WORD_RE, regex_tokens
from weaklabel.operators.lexicon import mention_spans
from weaklabel.operators.thesaurus import primary_synonyms, synonym_sets
from weaklabel.session import checkpointed

# Transformations of the spam augmentation, in policy order, and their mean-field probabilities.
SPAM_TFS = ["change_person", "swap_adjectives", "replace_verb", "replace_noun", "replace_adjective"]
MEAN_FIELD_P = [0.05, 0.05, 0.3, 0.3, 0.3]
# Transformations of tagged tokens, and the tag that each works on.
TAG_OF_TF = {"swap_adjectives": "ADJ", "replace_verb": "VERB", "replace_noun": "NOUN", "replace_adjective": "ADJ"}


@dataclass
class AugmentResources:
    lexicon: DataFrame
    thesaurus: DataFrame
    names: DataFrame


def splice(text: Column, start: Column, end: Column, replacement: Column) -> Column:
    """``text`` with characters [start, end) replaced."""
    return F.concat(F.substring(text, F.lit(1), start), replacement,
                    F.substring(text, end + 1, F.length(text) + 1))


def _draw(name: str, keys: Sequence[str], salt: str, *extra) -> Column:
    return h(name, salt, *[F.col(k) for k in keys], *extra)


def _listed(among: list[str]) -> Callable[[Column], Column]:
    """A function of an ``array<string>`` column: the numbers of the strings that are in ``among``."""
    known = pa.array(among, pa.string())

    @F.arrow_udf("array<int>")
    def places(rows: pa.Array) -> pa.Array:
        ends = rows.offsets.to_numpy()
        hits = np.flatnonzero(pc.is_in(rows.values, value_set=known).to_numpy(zero_copy_only=False))
        bounds = np.searchsorted(hits, ends)
        inside = hits[bounds[0]:bounds[-1]] - np.repeat(ends[:-1], np.diff(bounds))
        return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), pa.array(inside, pa.int32()))

    return places


def _with_new(df: DataFrame, keys: list[str], changed: DataFrame) -> DataFrame:
    return df.join(changed.select(*keys, "new_text"), keys, "left")


def _with_draws(df: DataFrame, keys: list[str], text: str, res: AugmentResources, salt: str) -> DataFrame:
    """``df``, which names in ``tf`` the transformation of each row, with ``pos``, ``_toks`` and ``_t``: the tag that the
    transformation works on, the tokens of the text, and the numbers of the random tokens with that tag that it changes:
    one, or up to two that are to be swapped."""
    tagged = res.lexicon.where(F.col("pos").isin(*TAG_OF_TF.values())).select(F.concat_ws(" ", "pos", "word")).distinct()
    places = _listed([r[0] for r in tagged.collect()])
    tag_of = F.create_map(*[F.lit(x) for pair in TAG_OF_TF.items() for x in pair])
    toks = df.withColumns({"pos": tag_of[F.col("tf")], "_toks": regex_tokens(F.col(text), TAG_TOKEN_RE)})
    found = toks.withColumn("_t", places(F.transform("_toks", lambda t: F.concat_ws(" ", "pos", F.lower(t)))))
    # Eight hexadecimal digits are in the order of the number that they write.
    digits = lambda i: F.substring(F.md5(hash_key(F.col("tf"), salt, *[F.col(k) for k in keys], i)), 1, 8)
    drawn = F.sort_array(F.transform("_t", lambda i: F.struct(digits(i).alias("r"), i.alias("idx"))))
    return found.withColumn("_t", F.slice(drawn, F.lit(1), F.when(F.col("tf") == "swap_adjectives", 2).otherwise(1))["idx"])


def _drawn_tokens(df: DataFrame, keys: list[str], text: str, res: AugmentResources, names: Sequence[str], salt: str) -> DataFrame:
    """The rows of ``_with_draws`` that have a token to change, for each of the transformations ``names``.

    Where ``df`` has a column ``tf``, each row takes part in that transformation only."""
    planned = df.where(F.col("tf").isin(*names)) if "tf" in df.columns else df.select("*", F.explode(F.array(*map(F.lit, names))).alias("tf"))
    return _with_draws(planned, keys, text, res, salt).where(F.size("_t") > 0)


def _with_edits(rows: DataFrame, text: str, res: AugmentResources) -> DataFrame:
    """``rows``, which have the columns of ``_with_draws``, with ``new_text`` in the place of ``pos``, ``_toks`` and ``_t``."""
    length = lambda parts, n: F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0), lambda s, x: s + F.length(x))
    cut = rows.withColumn("_gaps", F.when(F.size("_t") > 0, F.split(F.col(text), TAG_TOKEN_RE, -1)))

    def span(i: Column) -> Column:
        start = length(F.col("_gaps"), i + 1) + length(F.col("_toks"), i)
        token = F.get(F.col("_toks"), i)
        return F.struct(start.alias("start"), (start + F.length(token)).alias("end"), token.alias("token"))

    spans = cut.withColumn("_s", F.transform("_t", span)).drop("_toks", "_gaps")
    syn = primary_synonyms(res.thesaurus).select(F.col("word").alias("_w"), F.col("pos").alias("_p"), "synonym")
    one, pair = F.get("_s", F.lit(0)), F.sort_array("_s")
    found = spans.withColumn("_w1", F.lower(one["token"])).join(syn, (F.col("_w1") == F.col("_w")) & (F.col("pos") == F.col("_p")), "left")
    t, a, b = F.col(text), F.get(pair, F.lit(0)), F.get(pair, F.lit(1))
    swapped = F.concat(F.substring(t, F.lit(1), a["start"]), b["token"], F.substring(t, a["end"] + 1, b["start"] - a["end"]), a["token"],
                       F.substring(t, b["end"] + 1, F.length(t) + 1))
    new = F.when(F.col("tf") == "swap_adjectives", swapped).otherwise(splice(t, one["start"], one["end"], F.col("synonym")))
    return found.select(*[c for c in rows.columns if c not in ("pos", "_toks", "_t")], new.alias("new_text"))


def tagged_edits(df: DataFrame, keys: list[str], text: str, res: AugmentResources, names: Sequence[str] = tuple(TAG_OF_TF),
                 salt: str = "") -> DataFrame:
    """``keys..., tf, new_text`` for each of the transformations ``names`` that changes a row.

    A replacement takes one random token of its tag and puts in the primary synonym (first lemma of the first
    sense); it changes nothing when that token has none.  ``swap_adjectives`` swaps two distinct random adjectives."""
    edits = _with_edits(_drawn_tokens(df.select(*keys, text), keys, text, res, names, salt), text, res)
    return edits.select(*keys, "tf", "new_text").where(F.col("new_text").isNotNull())


def tf_change_person(df: DataFrame, keys: list[str], text: str, res: AugmentResources, salt: str = "") -> DataFrame:
    """Pick one mentioned person name and replace every occurrence of that string with
    a random name from the list."""
    spans = mention_spans(df.select(*keys, text), keys, text, res.names)
    chosen = spans.groupBy(*keys).agg(F.min_by("name", _draw("change_person", keys, salt, F.col("start"))).alias("_m"))
    names = res.names.select("name_idx", "name")
    listed = names.withColumn("_pos", (F.row_number().over(Window.orderBy("name_idx")) - 1).cast("bigint"))
    n = names.count()
    pick = F.pmod(_draw("change_person_to", keys, salt), F.lit(max(n, 1)))
    hit = chosen.withColumn("_pos", pick).join(listed.select("_pos", F.col("name").alias("_to")),
                                               "_pos")
    changed = hit.join(df.select(*keys, text), keys).select(
        *keys, F.replace(F.col(text), F.col("_m"), F.col("_to")).alias("new_text"))
    return _with_new(df, keys, changed)


def tf_replace_word(df: DataFrame, keys: list[str], text: str, res: AugmentResources, salt: str = "") -> DataFrame:
    """Lower-case the text, split it on white space, pick one random word and put in
    its first (smallest) synonym; words are re-joined with single spaces."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_RE), 0)
    i = F.when(F.size("_words") > 0, F.pmod(_draw("replace_word", keys, salt), F.size("_words")).cast("int"))
    chosen = df.withColumn("_words", words).withColumn("_i", i).withColumn("_w", F.get("_words", F.col("_i")))
    syn = synonym_sets(res.thesaurus).where(F.size("synonyms") > 0).select(
        F.col("word").alias("_w"), F.col("synonyms")[0].alias("_s"))
    new = F.array_join(F.transform("_words", lambda x, j: F.when(j == F.col("_i"), F.col("_s")).otherwise(x)), " ")
    return chosen.join(syn, "_w", "left").select(*df.columns, F.when(F.col("_s").isNotNull(), new).alias("new_text"))


def transformations(res: AugmentResources) -> dict[str, Callable[..., DataFrame]]:
    """Named transformations, each ``(df, keys, text, salt) -> df with new_text``.

    One function serves all that work on tagged tokens; it reads in column ``tf`` which one a row gets."""
    def tagged(df: DataFrame, keys: list[str], text: str, salt: str = "") -> DataFrame:
        return _with_edits(_with_draws(df, keys, text, res, salt), text, res)

    return {
        "change_person": lambda df, k, t, s="": tf_change_person(df, k, t, res, s),
        "replace_word": lambda df, k, t, s="": tf_replace_word(df, k, t, res, s),
    } | dict.fromkeys(TAG_OF_TF, tagged)


def mean_field_steps(key: Column, tfs: Sequence[str] = SPAM_TFS, p: Sequence[float] = MEAN_FIELD_P,
                     n_copies: int = 2, n_steps: int = 2, seed: int = 0) -> Column:
    """The plan of the row ``key`` as an array of ``copy_idx, step, tf``: each step of each copy draws a
    transformation independently with probabilities ``p`` (copies numbered from 1)."""
    if abs(sum(p) - 1.0) > 1e-9 or len(p) != len(tfs):
        raise ValueError("p must give one probability per transformation, summing to 1")
    bounds = list(zip(tfs, itertools.accumulate(p)))

    def choice(u: Column) -> Column:
        tf = F.lit(tfs[-1])
        for name, hi in reversed(bounds[:-1]):
            tf = F.when(u < hi, F.lit(name)).otherwise(tf)
        return tf

    return _steps({(c, s): bound(uniform("mean_field", seed, key, c, s), choice) for c in range(1, n_copies + 1) for s in range(n_steps)})


def _steps(tf_of: dict[tuple[int, int], Column]) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("copy_idx"), F.lit(s).alias("step"), tf.alias("tf")) for (c, s), tf in tf_of.items()])


def one_step(tf: str, n_copies: int = 2) -> Column:
    """The plan of any row, as in ``mean_field_steps``: each copy applies the single transformation once."""
    return _steps({(c, 0): F.lit(tf) for c in range(1, n_copies + 1)})


def mean_field_plan(keys: DataFrame, key: str, tfs: Sequence[str] = SPAM_TFS, p: Sequence[float] = MEAN_FIELD_P,
                    n_copies: int = 2, n_steps: int = 2, seed: int = 0) -> DataFrame:
    """``key, copy_idx, step, tf``: the plans of ``mean_field_steps``, a row for each step."""
    return keys.select(key).distinct().select(key, F.inline(mean_field_steps(F.col(key), tfs, p, n_copies, n_steps, seed)))


def random_plan(keys: DataFrame, key: str, tfs: Sequence[str] = SPAM_TFS, n_copies: int = 2,
                n_steps: int = 2, seed: int = 0) -> DataFrame:
    """``key, copy_idx, step, tf``: transformations drawn uniformly with replacement."""
    return mean_field_plan(keys, key, tfs, [1.0 / len(tfs)] * len(tfs), n_copies, n_steps, seed)


def apply_one_plan(keys: DataFrame, key: str, tf: str, n_copies: int = 2) -> DataFrame:
    """``key, copy_idx, step, tf``: each copy applies the single transformation once."""
    return keys.select(key).distinct().select(key, F.inline(one_step(tf, n_copies)))


def apply_policy(df: DataFrame, key: str, text: str, plan: DataFrame | Column, tfs: dict[str, Callable[..., DataFrame]],
                 keep_original: bool = True) -> DataFrame:
    """Rows of ``df`` (``copy_idx`` 0 when ``keep_original``) plus the changed copies of
    the plan, with all other columns carried over (``copy_idx`` from 1).  A function that stands under
    several names in ``tfs`` runs once a step, on the rows of all of them.

    The plan is a table ``key, copy_idx, step, tf`` or, so that no row has to look its steps up, a column of
    ``df`` that holds them.  ``df`` is read several times."""
    keys, row = [key, "copy_idx"], F.struct(*df.columns).alias("_row")
    if isinstance(plan, DataFrame):
        plans = plan.groupBy(key).agg(F.collect_list(F.struct("copy_idx", "step", "tf")).alias("_plan"))
        planned = checkpointed(df.select(key, row).join(plans, key))
    else:
        planned = df.select(key, row, plan.alias("_plan"))
    steps = sorted(r[0] for r in planned.select(F.explode("_plan.step")).distinct().collect())
    # A copy carries its original row and, once it differs, its own text: so it never has to be joined to them.
    cur = planned.select("*", F.explode(F.array_distinct("_plan.copy_idx")).alias("copy_idx")).withColumn("_new", F.lit(None).cast("string"))
    for step in steps:
        if step != steps[0]:
            cur = checkpointed(cur)
        todo = F.filter("_plan", lambda s: (s["copy_idx"] == F.col("copy_idx")) & (s["step"] == step))
        staged = cur.select("*", F.coalesce("_new", F.col("_row")[text]).alias(text), F.get(todo, F.lit(0))["tf"].alias("tf"))
        merged = staged.where(F.col("tf").isNull()).withColumn("new_text", F.lit(None).cast("string")).select(*cur.columns, "new_text")
        for fn in dict.fromkeys(tfs.values()):  # once for all names that it serves
            sub = staged.where(F.col("tf").isin(*[name for name, own in tfs.items() if own is fn]))
            merged = merged.unionByName(fn(sub, keys, text, f"step{step}").select(*cur.columns, "new_text"))
        cur = merged.withColumn("_new", F.coalesce("new_text", "_new")).drop("new_text")
    cols = [key, "copy_idx"] + [c for c in df.columns if c != key]
    changed = cur.where(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_row")[text]))
    copies = changed.select(*keys, *[(F.col("_new") if c == text else F.col("_row")[c]).alias(c) for c in df.columns if c != key])
    if not keep_original:
        return copies.select(*cols)
    return df.withColumn("copy_idx", F.lit(0)).select(*cols).unionByName(copies.select(*cols))
