"""DataFrame operators: page extraction, titles, salaries, language, skills,
storage, star schema, data tests and market and crawl reports."""
