"""weft.llm: operators that turn a raw document corpus into training data.

Each module holds one operator on DataFrames and the ready-made job over the
``documents`` or ``pages`` table that applies it:

- ``quality``: rules that vote on a document's quality, weighted by how reliable they prove.
- ``jaccard``: near-duplicate documents by the overlap of their word shingles.
- ``repeats``: word passages that already stand in an earlier document.
- ``suffixes``: byte strings that already occur earlier in the corpus.
- ``decontaminate``: passages of benchmark items inside documents.
- ``packing``: documents packed into fixed-length training sequences.
- ``token_files``: compact token-id files, written and read back.
- ``token_counts``: token counts without producing token ids.
- ``sharding``: a uniform shuffle into shards of exact size.
- ``html_text``: the main text of web pages.
- ``vector_codes``: vectors compressed to one codebook entry per part.
- ``toxicity``: a toxicity score from a weighted lexicon learned from labels.
- ``divergence``: how far the wording of each source lies from the others', and by which terms.

``text_arrays`` and ``key_match`` hold what several of them share.
"""
