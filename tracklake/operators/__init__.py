"""DataFrame operators: browse, search, playlists, queues, maintenance, catalog, discovery."""
