-- First lemma of the first sense per word and tag, unless it is the word.
SELECT word, pos, syn AS synonym FROM (
  SELECT word, pos, replace(arg_min(lemma, (sense_rank, lemma_rank, lemma)), '_', ' ') AS syn
  FROM thesaurus GROUP BY word, pos)
WHERE lower(syn) <> lower(word)
