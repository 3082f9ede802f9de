$overview
