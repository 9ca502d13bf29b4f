"""Decoding raw message files into rows."""

import os
from email.message import EmailMessage


def eml(subject_header, body_html=None, body_text=None, seq=1, labels='["Orders"]'):
    """A raw message with made-up headers and body, for the test."""
    msg = EmailMessage()
    msg["Subject"] = subject_header
    msg["From"] = "Orders <orders@shop.example>"
    msg["Date"] = "Sat, 01 Dec 2018 10:00:00 +0530"
    msg["Message-ID"] = f"<{seq}@shop.example>"
    msg["X-Archive-Seq"] = str(seq)
    msg["X-Labels"] = labels
    if body_text is not None:
        msg.set_content(body_text)
    if body_html is not None:
        if body_text is None:
            msg.set_content(body_html, subtype="html")
        else:
            msg.add_alternative(body_html, subtype="html")
    return bytes(msg)


def test_order_mail_from_archive(spark, scratch):
    from harvestlake.plans.mail import order_mail_from_archive_job

    root = f"{scratch}/archive"
    os.makedirs(f"{root}/INBOX", exist_ok=True)
    for seq, subject in [(1, "Order 1 at shop.example"), (2, "Newsletter"), (3, "Order 3 at shop.example")]:
        with open(f"{root}/INBOX/{seq}.eml", "wb") as fh:
            fh.write(eml(subject, "<p>x</p>", seq=seq))
    orders = order_mail_from_archive_job(spark, root, out_dir=f"{scratch}/out", marker="shop.example", size=2)
    got = sorted((r["seq"], r["batch_id"], r["record"].split("!#")[1]) for r in orders.collect())
    assert got == [(1, 1, "Sat Dec 01 04:30:00 UTC 2018"), (3, 0, "Sat Dec 01 04:30:00 UTC 2018")]


def test_order_mail_from_archive_numbered_by_arrival(spark, scratch):
    from email.message import EmailMessage

    from harvestlake.plans.mail import order_mail_from_archive_job

    root = f"{scratch}/archive"
    os.makedirs(f"{root}/INBOX", exist_ok=True)
    # Made-up messages without a message-number header, for the test.
    for name, day in [("c", 3), ("a", 1), ("b", 2)]:
        msg = EmailMessage()
        msg["Subject"] = f"Order {name} at shop.example"
        msg["Date"] = f"Sat, 0{day} Dec 2018 10:00:00 +0000"
        msg.set_content("hi")
        with open(f"{root}/INBOX/{name}.eml", "wb") as fh:
            fh.write(bytes(msg))
    orders = order_mail_from_archive_job(spark, root, out_dir=f"{scratch}/out", marker="shop.example",
                                         size=2, number_by_arrival=True)
    got = sorted((r["subject"], r["seq"], r["batch_id"]) for r in orders.collect())
    assert got == [("Order a at shop.example", 1, 1), ("Order b at shop.example", 2, 0), ("Order c at shop.example", 3, 0)]
