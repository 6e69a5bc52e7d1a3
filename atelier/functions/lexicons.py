"""Small word lists used by the review-text jobs.

The valences are this library's own hand-set scale (-4 very negative .. +4
very positive); shops plug in a larger lexicon as a DataFrame of
(word, valence) with the same shape.
"""

#: Word valences, -4..+4 (English, with a few Spanish, French and German words).
VALENCE = {
    "amazing": 3.2, "awesome": 3.1, "excellent": 3.2, "perfect": 3.0, "perfecta": 3.0, "perfecto": 3.0,
    "love": 3.2, "loved": 2.9, "great": 3.1, "good": 1.9, "gut": 1.9, "bien": 1.7, "bueno": 1.9, "buena": 1.9,
    "nice": 1.8, "jolie": 1.9, "bonito": 1.9, "ok": 0.9, "okay": 0.9, "fine": 0.8, "soft": 1.2, "suave": 1.2,
    "doux": 1.2, "weich": 1.2, "comfortable": 1.8, "comfy": 1.8, "flattering": 2.0, "beautiful": 2.9,
    "pretty": 2.2, "happy": 2.7, "satisfied": 1.8, "recommend": 1.5, "lovely": 2.8, "cute": 2.0,
    "bad": -2.5, "poor": -2.1, "terrible": -3.1, "awful": -3.1, "worst": -3.1, "hate": -2.7, "horrible": -2.5,
    "cheap": -1.2, "billig": -1.2, "barato": -1.0, "disappointed": -1.9, "disappointing": -2.2,
    "broken": -2.0, "ripped": -2.0, "torn": -1.9, "faded": -1.3, "blass": -1.3, "itchy": -1.5, "rough": -1.2,
    "small": -0.3, "tight": -0.6, "loose": -0.4, "late": -1.0, "return": -0.8, "returned": -1.0,
    "malo": -2.3, "mala": -2.3, "mauvais": -2.3, "schlecht": -2.3, "waste": -2.2, "useless": -2.4,
}

#: Words that flip the valence of the next three words.
NEGATIONS = ["not", "no", "never", "none", "nothing", "dont", "didnt", "doesnt", "isnt", "wasnt", "nicht",
             "kein", "pas", "nunca"]

#: Product aspects scored in review sentences.
ASPECTS = ["quality", "price", "size", "fit", "color", "fabric", "delivery", "comfort", "style", "material"]

#: Common English stop words removed before TF-IDF and topic models.
STOP_WORDS_EN = [
    "a", "about", "after", "again", "all", "also", "am", "an", "and", "any", "are", "as", "at", "be", "been",
    "before", "but", "by", "can", "could", "did", "do", "does", "for", "from", "had", "has", "have", "he",
    "her", "here", "him", "his", "how", "i", "if", "in", "into", "is", "it", "its", "just", "me", "more",
    "most", "my", "no", "nor", "not", "of", "off", "on", "once", "one", "only", "or", "other", "our", "out",
    "over", "own", "same", "she", "so", "some", "such", "than", "that", "the", "their", "them", "then",
    "there", "these", "they", "this", "those", "through", "to", "too", "under", "until", "up", "very", "was",
    "we", "were", "what", "when", "where", "which", "while", "who", "why", "will", "with", "would", "you",
    "your",
]

#: Frequent function words per language, used to tell the language of a text.
LANGUAGE_WORDS = {
    "en": ["the", "and", "is", "it", "this", "was", "to", "for", "my", "but", "would", "very", "with", "of"],
    "es": ["el", "es", "que", "en", "y", "muy", "pero", "los", "las", "del", "una", "con", "por", "talla"],
    "fr": ["est", "et", "le", "au", "mais", "les", "des", "une", "pour", "avec", "tres", "peu", "du", "pas"],
    "de": ["die", "ist", "und", "sich", "der", "aber", "das", "nicht", "ein", "eine", "mit", "sehr", "zu", "gut"],
}

#: English contractions expanded before tokenising (apostrophes normalised to ').
CONTRACTIONS = {
    "can't": "can not", "won't": "will not", "n't": " not", "'re": " are", "'s": " is", "'d": " would",
    "'ll": " will", "'ve": " have", "'m": " am",
}
