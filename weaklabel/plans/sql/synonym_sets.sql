-- Sorted synonyms of each thesaurus word over all senses and tags.
SELECT word, list_sort(list_distinct(list_filter(list(lower(replace(lemma, '_', ' '))), lambda x: x <> lower(word)))) AS synonyms
FROM thesaurus GROUP BY word
