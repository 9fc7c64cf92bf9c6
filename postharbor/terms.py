"""Default term lists. Every job that uses one accepts a parameter to override it."""

# Spelling variants of the singer's name that the collector tracks.
TRACK_PHRASES = ("tavrin quolby", "tavrinquolby", "tavrinqquolby")

# Keywords that classify a post as music-related and exclude it from the store.
MUSIC_KEYWORDS = ("music", "band", "tour", "number", "genre", "radio", "audio", "song")
