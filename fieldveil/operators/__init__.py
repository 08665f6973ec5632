"""DataFrame operators: subject sets and flags, field rewrites, rules, previews."""
