"""Call evaluation components: rubrics, cue phrases, prompts, and language and speech model backends."""
