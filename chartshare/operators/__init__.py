"""DataFrame operators: calendar, hierarchy, ownership, share, forecast, albums, checks, graphs."""
