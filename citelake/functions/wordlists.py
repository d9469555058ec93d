"""Default word lists. The topic model uses Spark's built-in English stop words."""

# English stop words removed from titles and abstracts when building the search index.
SEARCH_STOP_WORDS = tuple("""
    a an and are as at be but by for if in into is it no not of on or such that the their then there
    these they this to was will with
    """.split())

# Generic research terms that don't identify a subject and so make poor topic labels.
GENERIC_TERMS = tuple("""
    algorithm analysis approach based clinical compared data effect group identified learning method
    methods model models network observed patients performance proposed rate results risk sample study
    system time training treatment using
    """.split())
