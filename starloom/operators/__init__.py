"""Relational operators shared by the music and housing builders."""
