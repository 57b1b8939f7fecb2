-- Content types in today's spelling and in that of early builds.
(VALUES ('TV-Wwe', 'Tv-WWE'), ('TV-Sports', 'Tv-Sports'), ('TV-Kids', 'Tv-Kids'),
        ('Movies-Kids', 'Movies-kids'), ('TV-Originals', 'Tv-originals'), ('Movies', 'Movies'),
        ('TV-Others', 'Tv-Others')) AS spellings (modern, legacy)
