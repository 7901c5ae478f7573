"""Jobs to submit: text files in, text files out."""
