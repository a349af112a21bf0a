"""The aviation incident domain: cleaning, the star, reports, analyses, profiles, storage."""
