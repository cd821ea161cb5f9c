"""Reconcile the opening hours that restaurants list on two delivery platforms.

The menu platform describes hours inside its menus, the rule platform as
schedule rules per catalog.  This library flattens both feeds' JSON payloads
into opening windows (listing, weekday, open, close), pairs them with a full
outer match on listing and day, and labels each pair as ``In Range``,
``Out of Range with 5 mins difference``, ``Out of Range`` or ``Unknown``.
Everything runs as Spark DataFrame expressions.
"""
