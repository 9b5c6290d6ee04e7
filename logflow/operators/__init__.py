"""DataFrame-to-DataFrame operators: joins, aggregations, rankings,
sessions, connected components and word counts."""
