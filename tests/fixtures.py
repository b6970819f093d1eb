"""Small hand-made listing records and pages for tests. All values are made up for the tests."""

from __future__ import annotations

import json


def url(ref: str) -> str:
    return f"https://parts.example/p/{ref}/"


def document(ref, scraped_at, price, images, shipping, reviews, specs=None, item_url=None):
    return {
        "url": item_url or url(ref), "scraped_at": scraped_at, "ref_no": ref, "item_location": "Japan",
        "price": {"currency": "$", "original_price": None, "discount_price": None, "current_price": price,
                  "you_save_amount": None, "you_save_percent": None, "is_bargain_price": False},
        "people_viewing_now": 3, "specifications": specs or {}, "description": "made-up description",
        "images": images,
        "shipping": {"destination_country": "Kenya", "options": [
            {"destination_port": p, "freight_method": m, "price": c, "currency": "$", "etd": None, "eta": None,
             "estimated_delivery": None} for p, m, c in shipping]},
        "similar_items": [],
        "reviews": None if reviews is None else {
            "total_reviews_text": None, "total_reviews_count": None, "average_rating": None,
            "reviews_scraped": len(reviews),
            "reviews": [{"review_id": i, "rating": r, "reviewer_name": "A", "reviewer_country": "Kenya", "date": d,
                         "verified_buyer": True, "text": "ok"} for i, r, d in reviews]},
    }


PA1_SPECS = {"Product Name": "ALTERNATOR TOYOTA VITZ", "Condition": "Used", "Make": "TOYOTA", "Model": "Vitz",
             "Mileage": "52,000 km"}
PA2_SPECS = {"Product Name": "HEADLIGHT NISSAN", "Condition": "New", "Make": "NISSAN", "Model": "-"}


def hand_batch() -> list[str]:
    """Five records: two PA1 snapshots, one PA2, an exact repeat of the first, and one without reference."""
    r1 = document("PA1", "2026-07-16T10:00:00", 80, ["a1", "a2"],
                  [("Mombasa", "Sea", 50), ("Mombasa", "Air", 120), (None, "Sea", 30)],
                  [("r1", 5, "Mar 1, 2026"), ("r2", None, "Apr 2, 2026")], PA1_SPECS)
    r2 = document("PA1", "2026-07-16T10:00:00.120000", 70, ["a3"], [("Mombasa", "Sea", 55)],
                  [("r1", 5, "Mar 1, 2026"), ("r3", 2, "Jun 9, 2026")], PA1_SPECS)
    r3 = document("PA2", "2026-07-17T09:00:00", None, [], [("Durban", "Sea", None)], None, PA2_SPECS)
    r5 = document(None, "2026-07-17T09:30:00", 10, [], [], None, {}, item_url="https://parts.example/p/x/")
    return [json.dumps(r) for r in (r1, r2, r3, r1, r5)]
